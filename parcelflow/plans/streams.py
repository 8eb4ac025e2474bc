"""Streaming jobs run over a stored topic table until they have caught up.

Each job gets a fresh run folder under the shared checkpoint folder, replays the envelope
table as a stream (closing the last windows at the end of the input) and returns what its
sinks hold.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import report as rp
from ..operators.decode import ARRIVAL
from ..session import run_dir, prepare
from ..sources.sinks import console_feed, read_current
from ..sources.tables import (CHANGE_MESSAGES, ESTATE_MESSAGES, INTERACTIONS, LISTINGS, NEIGHBORHOODS, PRICE_CHANGES, read_table,
                              table_path)
from ..sources.topics import (EVENT_TOPICS, INTERACTION_TOPIC, MARKET_EVENT_TOPIC, PRICE_CHANGE_TOPIC,
                              read_envelopes)
from ..streaming import event_windows, feature_store, jobs
from . import events


# How long windows wait for late arrivals. A stored topic is read in one batch, so nothing is late.
DELAY = "2 minutes"
_CHANGE = ("price decimal(10,2), created_at timestamp_ntz, updated_at timestamp_ntz, operation string, ts_ms bigint, "
           "partition int, offset bigint")
ORDER_CHANGES = f"id bigint, user_id bigint, product_name string, quantity int, status string, {_CHANGE}"
PRODUCT_CHANGES = f"id bigint, name string, category string, stock_quantity int, {_CHANGE}"
CHANGE_COLUMNS = ["table_name", "id", "user_id", "product_name", "quantity", "name", "category", "stock_quantity", "price", "status",
                  "created_at", "updated_at", "operation", "ts_ms", "partition", "offset"]
FEATURES_AS_OF = dt.datetime(2026, 3, 31)
LANDED = "key string, value string, partition int, offset bigint, timestamp timestamp"
EVENT_LOG = ("table_name string, operation string, record_id string, data string, "
             "timestamp_ms bigint, processing_time timestamp")
USER_LOG = ("id bigint, name string, email string, created_at string, updated_at string, "
            "operation string, ts_ms bigint")


def _run(spark: SparkSession, label: str) -> jobs.RunFolder:
    prepare(spark)
    return jobs.RunFolder(spark, run_dir(spark, label))


def _windowed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    run = _run(spark, name.replace("_", "-") + "-stream")
    source = table_path(folder, ESTATE_MESSAGES)
    path = jobs.windowed(spark, source, run, name, DELAY, close=True)
    return jobs.stored(spark, path, jobs.on_arrival(read_envelopes(spark, source), name).schema)


def neighborhood_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute listing statistics on the arrival clock, one final row per closed window."""
    return _windowed(spark, folder, "neighborhood_stats")


def interaction_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute interaction counts on the arrival clock, one final row per closed window."""
    return _windowed(spark, folder, "interaction_counts")


def hot_properties_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hot properties on the arrival clock, one final row per closed window."""
    return _windowed(spark, folder, "hot_properties")


def market_trends_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly market trends on the arrival clock, one final row per closed window."""
    return _windowed(spark, folder, "market_trends")


def price_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Price alerts appended continuously from the price-change topic."""
    run = _run(spark, "price-alerts-stream")
    path = jobs.price_alerts(spark, table_path(folder, ESTATE_MESSAGES), run)
    return jobs.stored(spark, path, events.price_alerts(spark, folder).schema)


def listing_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing messages archived as text lines, one folder per 30-second window."""
    run = _run(spark, "listing-archive")
    path = jobs.listing_archive(spark, table_path(folder, ESTATE_MESSAGES), run)
    return jobs.read_archive(spark, path)


def _landing(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    run = _run(spark, topic + "-landing")
    kept, _ = jobs.landing(spark, table_path(folder, ESTATE_MESSAGES), run, topic)
    return jobs.stored(spark, kept, LANDED)


def market_event_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Market-event messages that are JSON objects, landed as received."""
    return _landing(spark, folder, MARKET_EVENT_TOPIC)


def price_change_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Price-change messages that are JSON objects, landed as received."""
    return _landing(spark, folder, PRICE_CHANGE_TOPIC)


def interaction_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction messages that are JSON objects, landed as received."""
    return _landing(spark, folder, INTERACTION_TOPIC)


def change_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """All change topics streamed into one generic change-event table."""
    run = _run(spark, "change-event-log")
    table = "change_event_log_" + run.base[-32:]
    path = jobs.change_event_log(spark, table_path(folder, CHANGE_MESSAGES), run, table)
    spark.sql(f"DROP TABLE {table}")  # the catalog entry of this replay; its files stay
    return jobs.stored(spark, path, EVENT_LOG)


def user_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every user change appended once to the user log."""
    run = _run(spark, "user-change-log")
    log, _ = jobs.user_change_log(spark, table_path(folder, CHANGE_MESSAGES), run)
    return jobs.stored(spark, log, USER_LOG)


def land_typed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Land the four event topics as typed tables with a quarantine; report per topic the
    input rows, accepted rows (in its typed table) and rejected rows (in the quarantine)."""
    run = _run(spark, "typed-events")
    source = table_path(folder, ESTATE_MESSAGES)
    paths = jobs.land_typed_events(spark, source, run)
    # Each count comes from its own place, so a lost row shows.
    parts = [read_envelopes(spark, source, EVENT_TOPICS).select("topic", F.lit("input").alias("place")),
             jobs.stored(spark, paths.pop("quarantine"), "topic string").select("topic", F.lit("rejected").alias("place"))]
    for topic, path in paths.items():
        parts.append(jobs.stored(spark, path, f"{ARRIVAL} timestamp")
                     .select(F.lit(topic).alias("topic"), F.lit("accepted").alias("place")))
    return reduce(DataFrame.unionByName, parts).groupBy("topic").agg(
        *[F.count_if(F.col("place") == place).alias(name) for place, name in
          (("input", "input_rows"), ("accepted", "accepted"), ("rejected", "rejected"))])


def analytics_app(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming application's five outputs as labelled console lines."""
    run = _run(spark, "analytics-app")
    paths = jobs.analytics_app(spark, table_path(folder, ESTATE_MESSAGES), run, DELAY, close=True)
    out = None
    for path in paths.values():
        part = jobs.stored(spark, path, "label string, line string")
        out = part if out is None else out.unionByName(part)
    return out


def processing_time_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics, hot properties and trends windowed on the processing clock, as lines."""
    run = _run(spark, "processing-time")
    paths = jobs.processing_time_windows(spark, table_path(folder, ESTATE_MESSAGES), run)
    stats = jobs.latest_updates(spark, paths["neighborhood_stats"], ["window_start", "neighborhood_id"])
    counts = jobs.latest_updates(spark, paths["interaction_counts"], ["window_start", "property_id"])
    trends = jobs.latest_updates(spark, paths["market_trends"], ["window_start", "neighborhood_id"])
    hot = counts.where(F.col("interaction_count") > 5)
    return (rp.report_lines(stats, rp.NEIGHBORHOOD_STATS)
            .unionByName(rp.report_lines(hot, rp.HOT_PROPERTY))
            .unionByName(rp.report_lines(trends, rp.MARKET_TREND)))


def typed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Order and product changes as typed rows; columns of the other table are null."""
    paths = jobs.typed_changes(spark, table_path(folder, CHANGE_MESSAGES), _run(spark, "typed-changes"))
    orders, products = (jobs.stored(spark, paths[name], schema).withColumn("table_name", F.lit(name))
                        for name, schema in (("orders", ORDER_CHANGES), ("products", PRODUCT_CHANGES)))
    return orders.unionByName(products, allowMissingColumns=True).select(*CHANGE_COLUMNS)


def live_feature_store(spark: SparkSession, folder: str, as_of: dt.datetime = FEATURES_AS_OF) -> DataFrame:
    """The property features at ``as_of`` after the event topics have been merged into the stored tables."""
    run = _run(spark, "feature-store")
    base = {name: read_table(spark, folder, name) for name in (LISTINGS, PRICE_CHANGES, INTERACTIONS, NEIGHBORHOODS)}
    paths = feature_store.keep_features(spark, table_path(folder, ESTATE_MESSAGES), run, base, as_of)
    return read_current(spark, paths[feature_store.FEATURES])


def event_time_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Neighborhood statistics, hot properties and market trends by event time; late messages correct them."""
    path, _ = event_windows.keep_windows(spark, table_path(folder, ESTATE_MESSAGES), _run(spark, "event-windows"))
    return event_windows.current_windows(spark, path)


def printed_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five analytic results as labelled lines, stored and printed to the consoles of the executors."""
    run, schema = _run(spark, "report"), "label string, line string"
    events.report_lines(spark, folder).write.parquet(run.out("lines"))
    run.run(console_feed(spark.readStream.schema(schema).parquet(run.out("lines")), run.checkpoint("console")))
    return jobs.stored(spark, run.out("lines"), schema)
