"""Skew-safe helpers against plain window functions on a key holding most rows."""

import datetime as dt
import random

from pyspark.sql import Window, functions as F

from parcelflow.operators.ranking import medians, value_counts
from parcelflow.operators.sequences import previous_row
from parcelflow.operators.joins import one_per_key, small_side


def _skewed(spark):
    random.seed(7)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 else f"K{i % 50}"
        rows.append((i, key, t0 + dt.timedelta(minutes=random.randint(0, 60 * 24 * 20)),
                     random.choice([None, 1.5, 2.5, 10.0, -3.0, 7.25])))
    return spark.createDataFrame(rows, "id bigint, k string, t timestamp, v double")


def test_previous_row_equals_lag(spark):
    df = _skewed(spark)
    got = previous_row(df, "k", ["t", "id"], F.date_trunc("day", "t"), ["id", "v"])
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("*", F.lag("id").over(w).alias("prev_id"), F.lag("v").over(w).alias("prev_v"),
                     (F.row_number().over(w) > 1).alias("has_prev"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_value_counts_equal_rank(spark):
    df = _skewed(spark).where("v is not null")
    vc = value_counts(df, ["k"], "v")
    w = Window.partitionBy("k").orderBy("v")
    want = (df.select("k", "v", (F.rank().over(w) - 1).alias("_lower"),
                      F.count(F.lit(1)).over(Window.partitionBy("k")).alias("_n")).distinct())
    assert sorted(map(tuple, vc.select("k", "v", "_lower", "_n").collect())) == sorted(map(tuple, want.collect()))


def test_medians_equal_exact_median(spark):
    df = _skewed(spark).where("v is not null")
    got = {r.k: r.median for r in medians(df, ["k"], "v").collect()}
    want = {r.k: r.m for r in df.groupBy("k").agg(F.median("v").alias("m")).collect()}
    assert got == want


def test_one_per_key_and_small_side(spark):
    df = _skewed(spark)
    last = {r.k: r.id for r in one_per_key(df, "k", F.struct("t", "id"), last=True).collect()}
    want = {r.k: r.id for r in df.groupBy("k").agg(F.max_by("id", F.struct("t", "id")).alias("id")).collect()}
    assert last == want
    small = small_side(spark.range(10), max_rows=100)
    big = small_side(spark.range(1000), max_rows=100)
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in big._jdf.queryExecution().logical().toString().lower()
