"""Text formats for feeds and archives."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def or_null(c: Column) -> Column:
    """A value as text, printing ``null`` for NULL."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def iso_instant(ts: Column) -> Column:
    """A timestamp as a UTC ISO-8601 instant ending in ``Z``.

    Seconds are always shown; the fraction has 3 or 6 digits, the shortest that is exact, and
    is left out when zero (2026-03-01T08:15:00Z, ...:00.120Z, ...:00.120001Z). Needs a UTC
    session time zone.
    """
    micros = F.unix_micros(ts)
    frac = F.pmod(micros, F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return (F.when(ts.isNull(), F.lit(None).cast("string"))
            .when(frac == 0, F.concat(base, F.lit("Z")))
            .when(frac % 1000 == 0,
                  F.concat(base, F.lit("."), F.lpad((frac / 1000).cast("bigint").cast("string"), 3, "0"), F.lit("Z")))
            .otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0"), F.lit("Z"))))


# Lead character of an escaped line break, and what each escape stands for.
_ESCAPE = "\u241b"
_BREAKS = {"n": "\n", "r": "\r"}


def one_line(text: Column) -> Column:
    """Text with its line breaks escaped; ``from_one_line`` restores it exactly."""
    text = F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE + "e"))
    for letter, mark in _BREAKS.items():
        text = F.replace(text, F.lit(mark), F.lit(_ESCAPE + letter))
    return text


def from_one_line(text: Column) -> Column:
    """The text that ``one_line`` escaped."""
    for letter, mark in _BREAKS.items():
        text = F.replace(text, F.lit(_ESCAPE + letter), F.lit(mark))
    return F.replace(text, F.lit(_ESCAPE + "e"), F.lit(_ESCAPE))
