"""Reference SQL (DuckDB dialect) stating what some jobs return, over the stored tables
registered as views under their own names. Tests compare each job with its statement."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The reference SQL of one job, by the job's name."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
