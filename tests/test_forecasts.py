"""Forecasts of views against what followed, and daily features whose dates are run again."""

import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelflow.operators.forecasts import view_forecast
from parcelflow.plans import features
from parcelflow.sources import sinks
from tests.support import folder

WEEK = dt.timedelta(days=7)


def error(expected, seen):
    return (seen * math.log(seen / expected) if seen else 0) - seen + expected


@pytest.mark.parametrize("t", [dt.datetime(2026, 3, 24), dt.datetime(2026, 3, 17)])
def test_forecasts_beat_the_mean_of_own_and_average_views(spark, t):
    views = [i for i in pq.read_table(f"{folder('sf0.01')}/property_interactions.parquet").to_pylist()
             if (i["interaction_type"] or "").strip().lower() == "view" and i["interaction_date"]]
    after = Counter(i["property_id"] for i in views if t < i["interaction_date"] <= t + WEEK)
    month = Counter(i["property_id"] for i in views if t - 4 * WEEK < i["interaction_date"] <= t)
    got = {r[0]: r[1] for r in features.listing_view_forecast(spark, folder("sf0.01"), t).collect()}
    mean = sum(month[p] for p in got) / 4 / len(got)
    plain = sum(error(month[p] / 8 + mean / 2, after[p]) for p in got)
    assert len(got) >= 500 and all(0 < f < math.inf for f in got.values())
    assert sum(error(f, after[p]) for p, f in got.items()) <= 0.9 * plain


def test_forecasts_without_views_and_from_the_past_alone(spark):
    # Made-up listings and views.
    t, views = dt.datetime(2026, 3, 24), "property_id string, interaction_date timestamp_ntz"
    listings = spark.createDataFrame([("a",), ("b",)], "property_id string")
    past = [("a", t)] * 5 + [("a", t - 3 * WEEK)] * 4 + [("c", t)]
    none, some, more = ({r[0]: r[1] for r in view_forecast(listings, spark.createDataFrame(rows, views), t).collect()}
                        for rows in ([], past, [*past, ("b", t + dt.timedelta(microseconds=1)), ("b", None), (None, t)]))
    assert none["a"] == none["b"] > 0 and some["a"] > some["b"] > 0 and some == more
    assert view_forecast(listings.limit(0), spark.createDataFrame(past, views), t).collect() == []


def test_dates_run_again_are_replaced_even_by_nothing(spark, tmp_path):
    base, days = str(tmp_path / "daily"), [dt.date(2026, 3, d) for d in (1, 2, 3)]
    first = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "x long, day date")
    sinks.replace_dates(first, base, "day", days)
    sinks.replace_dates(first.where(F.col("x") == 2).withColumn("x", F.lit(9).cast("long")), base, "day", days[1:])
    read = sinks.read_dates(spark, base, "day", first.schema)
    assert sorted(map(tuple, read.collect())) == [(0, days[0]), (9, days[2])]
    sinks.replace_dates(first.limit(0), base, "day", days)
    assert sinks.read_dates(spark, base, "day", first.schema).collect() == []
