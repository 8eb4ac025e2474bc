"""Streams equal the batch result on the arrival clock; restarts add nothing."""

import datetime as dt
import json
import threading
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelflow.plans import changes, events, streams
from parcelflow.sources.sinks import console_feed
from parcelflow.sources.tables import ESTATE_MESSAGES, table_path
from parcelflow.sources.topics import ENVELOPE, read_envelopes, stream_envelopes
from parcelflow.streaming import jobs
from parcelflow.streaming.runner import LateRowsError, run_queries
from tests.support import assert_same_rows, folder, spark_rows


def _batch_on_arrival(spark, d, name):
    topic, _ = jobs.WINDOWED[name]
    return jobs.on_arrival(read_envelopes(spark, table_path(d, ESTATE_MESSAGES), [topic]), name)


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("name", sorted(jobs.WINDOWED))
def test_windowed_stream_equals_batch_on_arrival(spark, name, tmp_path):
    d = folder("odd")
    run = jobs.RunFolder(spark, str(tmp_path))
    out = jobs.windowed(spark, table_path(d, ESTATE_MESSAGES), run, name, "2 minutes", close=True)
    got = spark.read.parquet(out)
    want = _batch_on_arrival(spark, d, name)
    assert_same_rows(_rows(got.select(*want.columns)), _rows(want), name)


def test_restart_adds_no_window(spark, tmp_path):
    d = folder("odd")
    run = jobs.RunFolder(spark, str(tmp_path))
    src = table_path(d, ESTATE_MESSAGES)
    out = jobs.windowed(spark, src, run, "interaction_counts", "2 minutes", close=False)
    before = spark.read.parquet(out).count()
    jobs.windowed(spark, src, run, "interaction_counts", "2 minutes", close=False)
    assert spark.read.parquet(out).count() == before
    jobs.windowed(spark, src, run, "interaction_counts", "2 minutes", close=True)
    after = spark.read.parquet(out).count()
    jobs.windowed(spark, src, run, "interaction_counts", "2 minutes", close=True)
    assert spark.read.parquet(out).count() == after > before


def test_alert_stream_equals_batch(spark):
    d = folder("odd")
    assert_same_rows(_rows(streams.price_alerts_stream(spark, d)), _rows(events.price_alerts(spark, d)), "alerts")


def test_landing_keeps_every_object_once(spark, tmp_path):
    d = folder("odd")
    run = jobs.RunFolder(spark, str(tmp_path))
    src = table_path(d, ESTATE_MESSAGES)
    kept, rejects = jobs.landing(spark, src, run, "market-events")
    n = spark.read.parquet(kept).count()
    jobs.landing(spark, src, run, "market-events")
    assert spark.read.parquet(kept).count() == n
    raw = read_envelopes(spark, src, ["market-events"]).count()
    assert n + spark.read.parquet(rejects).count() == raw


def test_archive_lines(spark):
    got = streams.listing_archive(spark, folder("odd"))
    raw = read_envelopes(spark, table_path(folder("odd"), ESTATE_MESSAGES), ["property-listings"])
    assert got.count() == raw.count()
    line = got.where(F.col("line").contains("Value: null")).count()
    assert line == raw.where(F.col("value").isNull()).count()
    assert got.where(F.col("line").rlike(r"^\[\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3}|\.\d{6})?Z\] Key: ")).count() == got.count()


def test_typed_landing_counts_add_up(spark):
    counts = streams.land_typed_events(spark, folder("odd")).collect()
    batch = {r.topic: tuple(r) for r in events.decode_counts(spark, folder("odd")).collect()}
    assert {r.topic: tuple(r) for r in counts} == batch


def test_analytics_app_equals_its_batch_parts(spark):
    d = folder("odd")
    app = streams.analytics_app(spark, d)
    src = table_path(d, ESTATE_MESSAGES)
    from parcelflow.operators import report as rp
    parts = [rp.report_lines(events.decoded_listings(spark, d), rp.NEW_LISTING),
             rp.report_lines(events.price_alerts(spark, d), rp.PRICE_ALERT)]
    for name, label in (("hot_properties", rp.HOT_PROPERTY), ("neighborhood_stats", rp.NEIGHBORHOOD_STATS),
                        ("market_trends", rp.MARKET_TREND)):
        parts.append(rp.report_lines(_batch_on_arrival(spark, d, name), label))
    want = parts[0]
    for p in parts[1:]:
        want = want.unionByName(p)
    assert_same_rows(_rows(app), _rows(want), "app")


def test_event_clock_stream_equals_batch_when_nothing_is_late(spark, tmp_path):
    d = folder("odd")
    run = jobs.RunFolder(spark, str(tmp_path))
    out = jobs.windowed(spark, table_path(d, ESTATE_MESSAGES), run, "market_trends", "2 minutes", close=True, clock="event")
    got = spark.read.parquet(out)
    want = events.market_trends(spark, d)
    assert_same_rows(_rows(got.select(*want.columns)), _rows(want), "event clock")


def test_jobs_leave_session_settings_unchanged(spark, tmp_path):
    keys = ["spark.sql.streaming.multipleWatermarkPolicy", "spark.sql.shuffle.partitions",
            "spark.sql.streaming.stateStore.providerClass"]
    before = {k: spark.conf.get(k, None) for k in keys}
    run = jobs.RunFolder(spark, str(tmp_path))
    jobs.windowed(spark, table_path(folder("odd"), ESTATE_MESSAGES), run, "market_trends", "2 minutes")
    assert {k: spark.conf.get(k, None) for k in keys} == before


# The messages below are made up for the tests.

def _send(spark, path, minutes, topic="property-interactions", value=None):
    """Append one message per arrival minute to a topic folder."""
    made_up = json.dumps({"propertyId": "p1", "userId": "u1", "interactionType": "VIEW",
                          "timestamp": "2026-03-01T08:00:00"})
    start = dt.datetime(2026, 3, 1, 8, tzinfo=dt.timezone.utc)
    rows = [(topic, "k", value or made_up, 0, m, start + dt.timedelta(minutes=m)) for m in minutes]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(path)


def _counted(spark, run):
    return spark.read.parquet(run.out("interaction_counts")).agg(F.sum("interaction_count")).first()[0]


def test_rows_that_arrive_between_runs_are_counted(spark, tmp_path):
    src, run = str(tmp_path / "in"), jobs.RunFolder(spark, str(tmp_path / "run"))
    _send(spark, src, [0, 30, 60])
    jobs.windowed(spark, src, run, "interaction_counts", "1 hour")
    _send(spark, src, [20, 90, 120])  # one is older than the newest of the first run
    jobs.windowed(spark, src, run, "interaction_counts", "1 hour", close=True)
    assert _counted(spark, run) == 6


@pytest.mark.parametrize("close, later", [(True, [90]), (False, [5])])
def test_rows_after_the_close_or_the_delay_fail_the_job(spark, tmp_path, close, later):
    src, run = str(tmp_path / "in"), jobs.RunFolder(spark, str(tmp_path / "run"))
    _send(spark, src, [0, 30, 60])
    jobs.windowed(spark, src, run, "interaction_counts", "2 minutes", close=close)
    _send(spark, src, later)
    for _ in range(2):  # the second run finds no new rows and must fail all the same
        with pytest.raises(LateRowsError):
            jobs.windowed(spark, src, run, "interaction_counts", "2 minutes")


def test_application_refuses_rows_after_the_close(spark, tmp_path):
    src, run = str(tmp_path / "in"), jobs.RunFolder(spark, str(tmp_path / "run"))
    _send(spark, src, [0, 1])
    jobs.analytics_app(spark, src, run, "2 minutes", close=True)
    _send(spark, src, [90])
    with pytest.raises(LateRowsError):
        jobs.analytics_app(spark, src, run, "2 minutes")


def test_topics_with_only_good_or_only_bad_messages_land(spark, tmp_path):
    _send(spark, str(tmp_path / "good/estate_messages.parquet"), [0, 1])
    _send(spark, str(tmp_path / "bad/estate_messages.parquet"), [0, 1], value="{")
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    assert _rows(streams.land_typed_events(spark, good)) == [("property-interactions", 2, 2, 0)]
    assert _rows(streams.land_typed_events(spark, bad)) == [("property-interactions", 2, 0, 2)]
    assert streams.interaction_landing(spark, bad).count() == 0
    assert streams.price_alerts_stream(spark, good).count() == 0


def test_archive_keeps_line_breaks(spark, tmp_path):
    text = '{"a":\r\n1,\n"b": "\u241bn \\\\n"}'
    src, run = str(tmp_path / "in"), jobs.RunFolder(spark, str(tmp_path / "run"))
    _send(spark, src, [0], "property-listings", text)
    lines = _rows(jobs.read_archive(spark, jobs.listing_archive(spark, src, run)).select("line"))
    assert lines == [(f"[2026-03-01T08:00:00Z] Key: k, Value: {text}",)]


def test_archive_writes_one_file_per_window(spark, tmp_path):
    src, run = str(tmp_path / "in"), jobs.RunFolder(spark, str(tmp_path / "run"))
    for _ in range(4):
        _send(spark, src, [0, 1], "property-listings", "{}")
    path = jobs.listing_archive(spark, src, run)
    assert jobs.read_archive(spark, path).count() == 8
    assert [len(list(window.glob("*.txt"))) for window in Path(path).glob("window=*")] == [1, 1]


def test_console_feed_shows_every_line(spark, tmp_path):
    src, shown = str(tmp_path / "in"), str(tmp_path / "shown")
    spark.range(500).selectExpr("'L' AS label", "concat('L> ', id) AS line").write.parquet(src)

    def show(line):
        with open(shown, "a") as out:
            out.write(line + "\n")

    lines = spark.readStream.schema("label string, line string").parquet(src)
    run_queries([console_feed(lines, str(tmp_path / "state"), show)])
    assert sorted(open(shown).read().split("\n")[:-1]) == sorted(f"L> {i}" for i in range(500))


def test_change_event_log_holds_every_normalized_change(spark):
    d = folder("odd")
    log = streams.change_event_log(spark, d).select("table_name", "operation", "record_id", "data")
    assert_same_rows(_rows(log), _rows(changes.normalized_changes(spark, d).select(*log.columns)), "log")


def test_application_runs_on_until_it_is_stopped(spark, tmp_path):
    src, seen = str(tmp_path / "in"), []
    run = jobs.RunFolder(spark, str(tmp_path / "run"), trigger={"processingTime": "1 second"})
    listing = json.dumps({"propertyId": "p1", "neighborhoodId": 1, "price": 5.0, "timestamp": "2026-03-01T08:00:00"})
    _send(spark, src, [0], "property-listings", listing)

    def lines(name, at_least):
        """Wait for the lines of an output; give up after some time, so that a fault can't hang the test."""
        for _ in range(120):
            found = jobs.stored(spark, run.out(name), "label string, line string").count()
            if found >= at_least:
                break
            time.sleep(1)
        return found

    def feed():
        try:
            seen.append(lines("listing_feed", 1))
            _send(spark, src, [60], "property-listings", listing)
            seen.extend([lines("listing_feed", 2), lines("neighborhood_stats", 1)])
        finally:
            for query in spark.streams.active:
                query.stop()

    feeder = threading.Thread(target=feed)
    feeder.start()
    outputs = jobs.analytics_app(spark, stream_envelopes(spark, src), run, "2 minutes")
    feeder.join()
    assert seen == [1, 2, 1]
    assert set(outputs) == set(jobs.APP_OUTPUTS)


def test_printed_report_holds_every_line(spark):
    d = folder("sf0.001")
    assert_same_rows(spark_rows(streams.printed_report(spark, d)), spark_rows(events.report_lines(spark, d)), "report")
