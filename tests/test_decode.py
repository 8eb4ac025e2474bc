"""Decoders against a brute-force strict-JSON decoder, plus hand-made edge cases."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from parcelflow.operators import decode as dec
from parcelflow.operators import messages as ms
from parcelflow.plans import events
from parcelflow.sources.topics import ENVELOPE
from tests import brute
from tests.support import assert_same_rows, folder

DECODERS = {
    "property-listings": events.decoded_listings,
    "price-changes": events.decoded_price_changes,
    "property-interactions": events.decoded_interactions,
    "market-events": events.decoded_market_events,
}


def envelopes(data):
    return pq.read_table(f"{folder(data)}/estate_messages.parquet").to_pylist()


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
@pytest.mark.parametrize("topic", sorted(DECODERS))
def test_decoder_matches_brute_force(spark, data, topic):
    cols = [f[1] for f in brute.FIELDS[topic]] + ["partition", "offset"]
    expected = [tuple(r[c] for c in cols) for r in brute.decode(envelopes(data), topic)]
    got = [tuple(_naive(v) if isinstance(v, dt.datetime) else v for v in r)
           for r in DECODERS[topic](spark, folder(data)).select(*cols).collect()]
    assert_same_rows(got, expected, topic)


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_reject_summary_matches_brute_force(spark, data):
    counts = Counter()
    for e in envelopes(data):
        if e["topic"] in brute.FIELDS:
            reason, _ = brute.judge(e["topic"], e["value"])
            if reason:
                counts[(e["topic"], reason)] += 1
    got = events.reject_summary(spark, folder(data)).collect()
    assert {(r.topic, r.reason): r.rejected for r in got} == dict(counts)


def _raw(spark, values, topic="property-listings"):
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(topic, "k", v, 0, i, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_listing_edge_cases(spark):
    # Made-up messages, several deliberately corrupted, for the test.
    raw = _raw(spark, [
        '{"neighborhoodId": 3, "timestamp": "2026-03-01T08:15:00"}',   # no fraction, no area
        '{"propertyId": "P", "bedrooms": 3.0, "price": "12.5"}',       # float int, numeric text
        '{"propertyId": "P", "price": NaN}',                            # not strict JSON
        '{"propertyId": "P", "colour": "red"}',                         # unknown field
        '{"propertyId": "P", "bedrooms": "three"}',                     # does not convert
        '{"propertyId": "P"',                                           # truncated
        '', None, 'null', '[1]', '"text"', '{}'])
    judged = dec.judge(raw, dec.LISTING_FIELDS).orderBy("offset").collect()
    reasons = [r.reason for r in judged]
    assert reasons == [None, None, "malformed", "unknown_field", "bad_value", "malformed",
                       "empty", "empty", "not_object", "not_object", "not_object", None]
    first, second = judged[0], judged[1]
    assert first.neighborhood_id == "3" and first.square_feet == 0 and first.price == 0.0
    assert first.timestamp == dt.datetime(2026, 3, 1, 8, 15)
    assert second.bedrooms == 3 and second.price == 12.5


def test_on_error_modes(spark):
    # Made-up messages; the second is deliberately truncated.
    raw = _raw(spark, ['{"propertyId": "P"}', '{"propertyId": '])
    assert dec.decode_listings(raw, "drop").rows.count() == 1
    q = dec.decode_listings(raw, "quarantine")
    assert q.rejects.select("reason").collect()[0].reason == "malformed"
    with pytest.raises(Exception):
        dec.decode_listings(raw, "fail").rows.collect()


def test_landing_split_keeps_any_object(spark):
    # Made-up values, some deliberately invalid, for the test.
    raw = _raw(spark, ['{"a": 1, "extra": [1]}', '{"a": ', 'null', '[1]', '{}', ''],
               topic="market-events")
    kept, rejects = ms.split_landing(raw)
    assert sorted(r.value for r in kept.collect()) == ['{"a": 1, "extra": [1]}', '{}']
    assert Counter(r.reason for r in rejects.collect()) == {"malformed": 1, "not_object": 2, "empty": 1}


def test_deduplicate_is_idempotent(spark):
    df = spark.read.parquet(f"{folder('odd')}/estate_messages.parquet")
    once = ms.deduplicate(df)
    twice = ms.deduplicate(once)
    assert once.count() == once.select("topic", "key", "value").distinct().count()
    assert_same_rows([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()], "dedup")
    assert once.join(df, ["topic", "partition", "offset"], "left_anti").count() == 0


def test_lateness_buckets(spark):
    # Made-up messages carrying only an event time.
    ts = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = [("t", "k", f'{{"timestamp": "{v}"}}', 0, i, ts) for i, v in enumerate([
        "2026-03-01T12:00:30", "2026-03-01T11:58:00", "2026-03-01T11:30:00",
        "2026-03-01T09:00:00", "2026-02-27T00:00:00", "2026-03-01T12:00:01.5"])]
    rows.append(("t", "k", "{}", 0, 9, ts))
    got = {(r.bucket): (r.rows, r.max_lateness_seconds)
           for r in ms.lateness_profile(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert got == {"ahead": (2, -1), "1-5m": (1, 120), "5-60m": (1, 1800),
                   "1-24h": (1, 10800), "over_24h": (1, 216000), "no_event_time": (1, None)}
