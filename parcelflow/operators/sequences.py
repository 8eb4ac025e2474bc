"""Ordered sequences per key without gathering a whole key in one task.

A plain ``lag() OVER (PARTITION BY key ORDER BY t)`` sends every row of a key to one task, so a
key holding a third of the data would sort a third of the data on one executor. Here rows are
ordered inside ``(key, bucket)`` slices, where the bucket is a coarse, order-preserving
function of the ordering (a day or an hour), and the first row of each slice takes its
predecessor from the last row of the key's previous non-empty slice. That second step works on
one summary row per slice, so no task ever holds more than one slice of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def previous_row(df: DataFrame, key: str, order: list[str], bucket: Column,
                 carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value of the previous row of the same
    key by ``order``, plus ``has_prev``.

    ``bucket`` must be non-NULL and non-decreasing in ``order``; ``order`` must make rows of a
    key distinct.
    """
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = b.select("*", F.row_number().over(inner).alias("_rn"),
                     *[F.lag(c).over(inner).alias(f"_lp_{c}") for c in carry])
    last = (b.groupBy(key, "_bucket")
            .agg(F.max_by(F.struct(*[F.col(c) for c in carry]),
                          F.struct(*[F.col(c) for c in order])).alias("_last")))
    across = Window.partitionBy(key).orderBy("_bucket")
    prev_slice = last.select(key, "_bucket", F.lag("_last").over(across).alias("_pslice"))
    joined = local.join(prev_slice, [key, "_bucket"], "left")
    first = F.col("_rn") == 1
    return joined.select(
        *df.columns,
        *[F.when(first, F.col("_pslice")[c]).otherwise(F.col(f"_lp_{c}")).alias(f"prev_{c}")
          for c in carry],
        F.when(first, F.col("_pslice").isNotNull()).otherwise(F.lit(True)).alias("has_prev"))
