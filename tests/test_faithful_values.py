"""Values that must come through unchanged: strict JSON, large integers, decimals, white space."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelflow.functions import json_fields as jf
from parcelflow.functions.numbers import fixed_text, half_up_decimal
from parcelflow.operators import decode, summaries, views
from parcelflow.plans import events
from parcelflow.session import prepare
from tests.support import folder


def test_only_one_json_value_is_accepted(spark):
    # Deliberately broken messages.
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} xyz', "{} {}", "{},{}", "{}]", '{},0] "x"', "", " ", None, "{", "null", "7"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, value string").withColumn("p", jf.parse(F.col("value")))
    got = {r["i"] for r in rows.where("p IS NOT NULL").select("i").collect()}
    assert got == {0, 1, 11, 12}
    assert rows.where(jf.as_object(F.col("p")).isNotNull()).count() == 2


@pytest.mark.parametrize("value, scale, want", [(40.12345678, 8, "40.12345678"), (-0.5, 0, "-1"), (1.005, 2, "1.00"), (0.125, 2, "0.13")])
def test_decimals_keep_their_scale(spark, value, scale, want):
    got = spark.range(1).select(half_up_decimal(F.lit(value), 10, scale)).first()[0]
    assert got == Decimal(want)


def test_large_doubles_print_in_full(spark):
    got = spark.createDataFrame([(1e17,), (-1e20,), (1234.5,)], "x double").select(fixed_text(F.col("x"))).collect()
    assert [r[0] for r in got] == ["100000000000000000.00", "-100000000000000000000.00", "1234.50"]


def test_all_white_space_is_trimmed(spark):
    rows = spark.createDataFrame([("\tView\n",), (" view ",)], "interaction_type string")
    assert rows.where(summaries.normalized("interaction_type") == "view").count() == 2


def test_repricing_returns_the_given_percentage(spark):
    listings = spark.createDataFrame([(1, "A", Decimal("100000.00")), (2, "B", Decimal("10.00"))], "id long, property_id string, price decimal(12,2)")
    asked = spark.createDataFrame([("A", 12.345678901234567, "r", None), ("A", -10.0, "r", None), ("B", 2e10, "r", None)],
                                  "property_id string, change_percentage double, change_reason string, timestamp timestamp")
    got = {r["change_percentage"]: (r["new_price"], r["change_amount"]) for r in views.reprice_listings(asked, listings).collect()}
    assert got == {12.345678901234567: (Decimal("112345.68"), Decimal("12345.68")), -10.0: (Decimal("90000.00"), Decimal("-10000.00")),
                   2e10: (Decimal("2000000010.00"), Decimal("2000000000.00"))}


def _messages(spark, topic, values):
    return spark.createDataFrame([(topic, "k", v, 0, i, dt.datetime(2026, 3, 1)) for i, v in enumerate(values)],
                                 "topic string, key string, value string, partition int, offset long, timestamp timestamp")


def test_events_keep_number_text_and_accept_every_iso_local_time(spark):
    times = ["2026-03-01T08:15", "2026-03-01T08:15:30", "2026-03-01T08:15:30.123456789", "2026-03-01", "2026-03-01T08", "2026-02-30T08:15"]
    values = [f'{{"neighborhoodId":7.50,"timestamp":"{t}"}}' for t in times] + ['{"neighborhoodId":1,"neighborhoodId":3}']
    found = decode.decode_market_events(_messages(prepare(spark), decode.MARKET_EVENT_TOPIC, values))
    assert [(r["neighborhood_id"], r["timestamp"]) for r in found.rows.orderBy("offset").collect()] == [
        ("7.50", dt.datetime(2026, 3, 1, 8, 15)), ("7.50", dt.datetime(2026, 3, 1, 8, 15, 30)),
        ("7.50", dt.datetime(2026, 3, 1, 8, 15, 30, 123456)), ("3", None)]
    assert {r["reason"] for r in found.rejects.collect()} == {"bad_value"}


def test_decoders_store_rejected_messages_with_their_reasons(spark, tmp_path):
    found = events.decoded_market_events(spark, folder("odd"), str(tmp_path / "quarantine"))
    kept = spark.read.parquet(str(tmp_path / "quarantine"))
    whole = events.messages(spark, folder("odd"), decode.MARKET_EVENT_TOPIC)
    want = decode.judge_all(whole).where("reason is not null").groupBy("reason").count()
    assert {tuple(r) for r in kept.groupBy("reason").count().collect()} == {tuple(r) for r in want.collect()} != set()
    assert found.count() + kept.count() == whole.count()
