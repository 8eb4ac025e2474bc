"""Change-data-capture jobs: normalization rules, audits, fold, diff and log streams."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from parcelflow.plans import changes, streams
from parcelflow.sources.tables import CHANGE_MESSAGES, table_path
from parcelflow.sources.topics import ENVELOPE
from parcelflow.streaming import jobs
from parcelflow.streaming.jobs import RunFolder
from tests.support import assert_same_rows, folder

NOW = 1_800_000_000_000


def _messages(spark, values, topic="cdc.public.users"):
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(topic, '{"id": 1}', v, 0, i, ts) for i, v in enumerate(values)], ENVELOPE)


def _brute_current_state(data):
    best = {}
    for m in pq.read_table(f"{folder(data)}/change_messages.parquet").to_pylist():
        try:
            obj = json.loads(m["value"]) if m["value"] else None
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("id"), int) or isinstance(obj.get("id"), bool):
            continue
        arrival = m["timestamp"]
        ms = obj["__ts_ms"] if isinstance(obj.get("__ts_ms"), int) else \
            int(arrival.timestamp() * 1000)
        order = (ms, arrival, m["partition"], m["offset"])
        key = (m["topic"].rsplit(".", 1)[-1], obj["id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, obj)
    out = []
    for (table, rid), ((ms, *_), obj) in best.items():
        if obj.get("__op") != "d":
            out.append((table, rid, {k: v for k, v in obj.items() if not k.startswith("__")},
                        obj.get("__op"), ms))
    return out


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_current_state_matches_brute_force(spark, data):
    got = [(r.table_name, r.record_id, json.loads(r.data), r.last_op, r.last_ts_ms)
           for r in changes.current_state(spark, folder(data)).collect()]
    assert sorted(got, key=_table_and_id) == sorted(_brute_current_state(data), key=_table_and_id)


def _table_and_id(row):
    return row[0], row[1]


def test_user_log_stream_equals_batch(spark):
    d = folder("odd")
    batch = changes.user_change_log(spark, d)
    stream = streams.user_change_log(spark, d)
    assert_same_rows([tuple(r) for r in stream.collect()], [tuple(r) for r in batch.collect()], "user log")


def test_event_log_stream_holds_every_normalized_row_once(spark):
    d = folder("odd")
    logged = streams.change_event_log(spark, d).drop("processing_time")
    batch = changes.normalized_changes(spark, d)
    cols = ["table_name", "operation", "record_id", "data"]
    assert_same_rows([tuple(r) for r in logged.select(*cols).collect()],
                     [tuple(r) for r in batch.select(*cols).collect()], "event log")


def test_change_rates_count_dated_messages(spark):
    rates = changes.change_rates(spark, folder("odd"))
    dated = changes.normalized_changes(spark, folder("odd"), now_ms=0).where(F.col("timestamp_ms") > 0)
    assert rates.agg(F.sum("changes")).first()[0] == dated.count()


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_typed_changes_account_for_every_message(spark, tmp_path, data):
    source = table_path(folder(data), CHANGE_MESSAGES)
    run = RunFolder(spark, str(tmp_path))
    paths = jobs.typed_changes(spark, source, run)
    counts = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    assert jobs.typed_changes(spark, source, run) == paths
    assert {name: spark.read.parquet(path).count() for name, path in paths.items()} == counts
    sent = spark.read.parquet(source).where("value is not null and topic <> 'cdc.public.users'")
    assert sum(counts.values()) == sent.count() and counts["quarantine"] > 0
    got = streams.typed_changes(spark, folder(data))
    raw = {(m["topic"].rsplit(".")[-1], m["partition"], m["offset"]): m["value"] for m in sent.collect()}
    for r in got.collect():
        image = json.loads(raw[r["table_name"], r["partition"], r["offset"]])
        assert (r["id"], r["operation"], r["name"], r["status"]) == tuple(image.get(k) for k in ("id", "__op", "name", "status"))
