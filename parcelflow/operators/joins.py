"""Join helpers: size-checked broadcasts and one-row-per-key lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# A lookup side is broadcast only when it is proven to have at most this many rows.
DEFAULT_BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to a
    shuffle join.

    The check runs a bounded count (``limit(max_rows + 1)``), so it reads at most
    ``max_rows + 1`` rows; on a streaming frame the hint is never applied.
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def one_per_key(df: DataFrame, key: str | list[str], order: Column | str,
                last: bool = False) -> DataFrame:
    """Keep one row per key: the one with the smallest ``order`` (or the largest, ``last=True``).

    Built as a ``min_by``/``max_by`` aggregate, so Spark reduces each key map-side before the
    shuffle and a hot key never gathers its rows in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    pick = F.max_by if last else F.min_by
    packed = pick(F.struct(*[F.col(c) for c in rest]), order_col).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)
