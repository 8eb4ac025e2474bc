"""Stored event-time windows equal the batch aggregates, however late and in whatever pieces messages come."""

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import decode as dec
from parcelflow.plans import events, streams
from parcelflow.sources.tables import ESTATE_MESSAGES, read_table
from parcelflow.sources.topics import ENVELOPE
from parcelflow.streaming import event_windows as ew
from parcelflow.streaming.jobs import RunFolder
from tests.support import assert_same_rows, folder

COLUMNS = ["report", "window_start", "window_end", "key", "count", "avg_price", "min_price", "max_price", "avg_square_feet",
           "avg_impact_score", "trend_direction"]


def rows(df):
    return [tuple(r[c] for c in COLUMNS) for r in df.collect()]


def expected(spark, data):
    found = [(ew.STATS, events.neighborhood_stats(spark, data), {"neighborhood_id": "key"}),
             (ew.HOT, events.hot_properties(spark, data), {"property_id": "key", "interaction_count": "count"}),
             (ew.TREND, events.market_trends(spark, data).drop("timestamp"), {"neighborhood_id": "key", "event_count": "count"})]
    empty = spark.createDataFrame([], "avg_price double, min_price double, max_price double, avg_square_feet double, "
                                      "avg_impact_score double, trend_direction string")
    out = []
    for name, df, names in found:
        df = df.withColumnsRenamed(names).withColumn("report", F.lit(name))
        out += rows(empty.unionByName(df, allowMissingColumns=True))
    return out


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_equals_batch_aggregates(spark, data):
    assert_same_rows(rows(streams.event_time_analytics(spark, folder(data))), expected(spark, folder(data)), data)


def test_late_halves_and_restarts_correct_stored_windows(spark, tmp_path):
    messages = read_table(spark, folder("odd"), ESTATE_MESSAGES).select(*[f.name for f in ENVELOPE])
    source, run = str(tmp_path / "topic"), RunFolder(spark, str(tmp_path / "run"))
    half = F.pmod(F.hash("value", "offset"), F.lit(2))
    for part in (1, 0):  # each half holds rows of windows that the other half also fills
        messages.where(half == part).coalesce(1).write.mode("append").parquet(source)
        path, quarantine = ew.keep_windows(spark, source, run)
    want = expected(spark, folder("odd"))
    assert_same_rows(rows(ew.current_windows(spark, path)), want, "two runs")
    ew.keep_windows(spark, source, run)
    assert_same_rows(rows(ew.current_windows(spark, path)), want, "nothing new")
    rejected = dec.judge_all(messages).where((F.col("reason").isNotNull()) & F.col("topic").isin(*ew.REPORTS))
    assert spark.read.parquet(quarantine).count() == rejected.count() > 0


def test_nothing_to_read_gives_no_windows(spark, tmp_path):
    source = str(tmp_path / "topic")
    spark.createDataFrame([], ENVELOPE).write.parquet(source)
    path, _ = ew.keep_windows(spark, source, RunFolder(spark, str(tmp_path / "run")))
    assert ew.current_windows(spark, path).collect() == []
