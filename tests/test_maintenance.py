"""Table maintenance: idempotency laws, stored rows untouched, ids unique, atomic versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import maintenance as mt
from parcelflow.plans import events, maintenance
from parcelflow.sources import sinks
from parcelflow.sources import tables as tb
from tests.support import assert_same_rows, folder

NOW = dt.datetime(2026, 3, 31)


@pytest.fixture(scope="module")
def inputs(spark):
    d = folder("odd")
    return (tb.read_table(spark, d, tb.LISTINGS), events.decoded_listings(spark, d))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_insert_keeps_stored_rows_and_is_idempotent(spark, inputs):
    stored, decoded = inputs
    once = mt.insert_new_listings(stored, decoded, NOW).cache()
    assert stored.exceptAll(once.select(*stored.columns)).count() == 0
    assert once.select("id").distinct().count() == once.count()
    assert once.select("property_id").distinct().count() == once.count()
    twice = mt.insert_new_listings(once, decoded, NOW)
    assert_same_rows(_rows(twice), _rows(once), "insert twice")
    new = once.join(stored.select("property_id"), "property_id", "left_anti")
    assert new.where(F.col("listing_date") != F.lit(NOW)).count() == 0
    assert new.where(~F.col("is_active")).count() == 0


def test_insert_takes_first_message(spark):
    from parcelflow.sources.topics import ENVELOPE
    from parcelflow.operators import decode as dec
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([
        ("property-listings", "k", '{"propertyId": "N1", "price": 2.005, "timestamp": "2026-03-02T00:00:00"}', 0, 1, ts),
        ("property-listings", "k", '{"propertyId": "N1", "price": 9.0, "neighborhoodId": "x"}', 0, 2, ts),
    ], ENVELOPE)
    stored = spark.createDataFrame([(5, "OLD", None, None, None, None, None, None, None, None, None, True, None, None)],
                                   tb_schema(spark))
    out = mt.insert_new_listings(stored, dec.decode_listings(raw).rows, NOW)
    new = out.where("property_id = 'N1'").collect()[0]
    assert str(new.price) == "9.00" and new.neighborhood_id is None and new.id == 6


def tb_schema(spark):
    return spark.read.parquet(f"{folder('odd')}/property_listings.parquet").schema


def test_upsert_is_idempotent_and_keeps_identity(spark, inputs):
    stored, decoded = inputs
    once = mt.upsert_listings(stored, decoded, NOW).cache()
    assert once.select("property_id").distinct().count() == once.count()
    twice = mt.upsert_listings(once, decoded, NOW)
    assert_same_rows(_rows(twice), _rows(once), "upsert twice")
    identity = ["id", "property_id", "listing_date", "is_active"]
    assert stored.select(*identity).exceptAll(once.select(*identity)).count() == 0


def test_apply_price_changes_twice_equals_once(spark):
    d = folder("odd")
    listings = tb.read_table(spark, d, tb.LISTINGS)
    changes = tb.read_table(spark, d, tb.PRICE_CHANGES)
    once = mt.apply_price_changes(listings, changes)
    twice = mt.apply_price_changes(once, changes)
    assert_same_rows(_rows(twice), _rows(once), "apply twice")


def test_versions_are_atomic_and_ordered(spark, tmp_path):
    base = str(tmp_path / "table")
    a = spark.range(3).withColumnRenamed("id", "x")
    b = spark.range(5).withColumnRenamed("id", "x")
    sinks.commit_version(a, base)
    sinks.commit_version(b, base)
    assert sinks.committed_versions(spark, base) == [1, 2]
    assert sinks.read_current(spark, base).count() == 5


def test_reload_dimensions_twice_equals_once(spark, tmp_path):
    d = folder("odd")
    target = str(tmp_path / "dims")
    first = _rows(maintenance.reload_dimensions(spark, d, target))
    second = _rows(maintenance.reload_dimensions(spark, d, target))
    assert_same_rows(second, first, "reload")
    assert_same_rows(first, _rows(tb.read_table(spark, d, tb.NEIGHBORHOODS)), "source")


def test_assign_ids_are_dense(spark):
    df = spark.range(1000).select(F.format_string("P%04d", "id").alias("property_id"))
    ids = sorted(r.id for r in mt.assign_ids(df.repartition(7), 41, "property_id").collect())
    assert ids == list(range(42, 1042))


def test_insert_if_absent_first_row_wins(spark):
    # Made-up user rows: an existing email, and one new email sent twice.
    target = spark.createDataFrame([(1, "a@x", "A", "pending")], "id int, email string, name string, status string")
    incoming = spark.createDataFrame([(7, "a@x", "A2"), (8, "b@x", "B1"), (9, "b@x", "B2")],
                                     "id int, email string, name string")
    out = mt.insert_if_absent(target, incoming, "email", F.col("id"), {"status": F.lit("pending")})
    assert sorted(map(tuple, out.collect())) == [(1, "a@x", "A", "pending"), (8, "b@x", "B1", "pending")]


def test_keyed_update_touches_matched_rows(spark):
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    target = spark.createDataFrame([(1, 100, t0), (2, 200, t0)], "id int, price int, updated_at timestamp_ntz")
    updates = spark.createDataFrame([(1, 100, 5), (3, 999, 6)], "id int, price int, seq int")
    out = mt.keyed_update(target, updates, "id", F.col("seq"), ["price"], F.lit(t1).cast("timestamp_ntz"))
    assert sorted(map(tuple, out.collect())) == [(1, 100, t1), (2, 200, t0)]


def test_failed_version_is_invisible_and_skipped(spark, tmp_path):
    base = str(tmp_path / "table")
    sinks.commit_version(spark.range(3), base)
    (tmp_path / "table" / "v=2").mkdir()  # a version whose write never committed
    assert sinks.committed_versions(spark, base) == [1]
    assert sinks.read_current(spark, base).count() == 3
    path = sinks.commit_version(spark.range(4), base)
    assert path.endswith("v=3") and sinks.read_current(spark, base).count() == 4
