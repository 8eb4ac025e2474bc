"""Exact ranks and medians inside groups without sorting a whole group in one task.

A group (a city, say) may hold a third of all listings. Instead of a window over the group,
values are first counted per distinct value, then split into coarse value buckets (the
leading significant digits). The number of smaller values in the group is the sum of the
bucket totals below the value's bucket, a window over at most a few thousand bucket rows per
group, plus the count of smaller values inside its own bucket, a window over one bucket.

The work per task is bounded by the value domain, not by the group size: with three
significant digits a bucket spans 0.1% to 1% of its values, so for prices in cents a bucket
holds at most about a hundred thousand distinct values however many listings share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def value_bucket(value: Column, digits: int = 3) -> Column:
    """A coarse, order-preserving bucket of a positive or negative number: its sign, decimal
    exponent and leading ``digits`` significant digits."""
    v = value.cast("double")
    a = F.abs(v)
    exp = F.when(a > 0, F.floor(F.log10(a))).otherwise(F.lit(-400))
    lead = F.when(a > 0, F.floor(a / F.pow(F.lit(10.0), exp - (digits - 1)))).otherwise(F.lit(0))
    key = exp * 10 ** digits + lead
    return F.when(v < 0, -key - 1).otherwise(key).cast("bigint")


def value_counts(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group and distinct value: its count ``_c``, the count of smaller values ``_lower``
    and the group size ``_n``. NULL values are left out."""
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_b", value_bucket(F.col(value))))
    totals = counts.groupBy(*group, "_b").agg(F.sum("_c").alias("_bc"))
    below = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    totals = totals.select(*group, "_b",
                           F.coalesce(F.sum("_bc").over(below), F.lit(0)).alias("_below_bucket"),
                           F.sum("_bc").over(whole).alias("_n"))
    inside = Window.partitionBy(*group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*group, "_b", value, "_c",
                           F.coalesce(F.sum("_c").over(inside), F.lit(0)).alias("_below_inside"))
    return (counts.join(totals, [*group, "_b"])
            .select(*group, value, "_c", (F.col("_below_bucket") + F.col("_below_inside")).alias("_lower"),
                    "_n"))


def medians(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` per group: the middle value, or the mean of the two middle
    values for an even count."""
    vc = value_counts(df, group, value)
    n = F.col("_n")
    k1 = F.floor((n + 1) / 2)
    k2 = F.floor(n / 2) + 1
    def holds(k: Column) -> Column:
        return (F.col("_lower") < k) & (k <= F.col("_lower") + F.col("_c"))
    return (vc.where(holds(k1) | holds(k2))
            .groupBy(*group)
            .agg(F.max(F.when(holds(k1), F.col(value))).alias("_m1"),
                 F.max(F.when(holds(k2), F.col(value))).alias("_m2"))
            .select(*group, ((F.col("_m1") + F.col("_m2")) / 2).alias("median")))
