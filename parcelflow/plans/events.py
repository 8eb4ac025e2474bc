"""Jobs over the raw event topics: decoding, windowed analytics, alerts and the text feed.

Batch jobs window on the event time carried in each message, falling back to the arrival
time when the message has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import analytics as an
from ..operators import decode as dec
from ..operators import messages as ms
from ..operators import report as rp
from ..session import prepare, run_dir
from ..sources.sinks import append_table
from ..sources.tables import ESTATE_MESSAGES, table_path
from ..sources.topics import read_envelopes


def messages(spark: SparkSession, folder: str, *topics: str) -> DataFrame:
    """Envelopes of the event topics (all when none are named), spread over the cluster's
    task slots when the stored table has fewer splits than that."""
    prepare(spark)
    return read_envelopes(spark, table_path(folder, ESTATE_MESSAGES), topics or None,
                          min_partitions=spark.sparkContext.defaultParallelism)


def _decoded(spark: SparkSession, folder: str, topic: str) -> dec.Decoded:
    return dec.decode(messages(spark, folder, topic), dec.TOPIC_FIELDS[topic])


def _set_aside(spark: SparkSession, folder: str, topic: str, quarantine: str | None) -> DataFrame:
    """Valid messages of a topic; the others are appended to ``quarantine`` with their reasons, or stored in
    a new run folder."""
    found = _decoded(spark, folder, topic)
    append_table(found.rejects, quarantine or run_dir(spark, f"{topic}-quarantine"))
    return found.rows


def decoded_listings(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Valid listing messages as a typed table; rejected ones are stored with their reasons."""
    return _set_aside(spark, folder, dec.LISTING_TOPIC, quarantine)


def decoded_price_changes(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Valid price-change messages as a typed table; rejected ones are stored with their reasons."""
    return _set_aside(spark, folder, dec.PRICE_CHANGE_TOPIC, quarantine)


def decoded_interactions(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Valid interaction messages as a typed table; rejected ones are stored with their reasons."""
    return _set_aside(spark, folder, dec.INTERACTION_TOPIC, quarantine)


def decoded_market_events(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Valid market-event messages as a typed table; rejected ones are stored with their reasons."""
    return _set_aside(spark, folder, dec.MARKET_EVENT_TOPIC, quarantine)


def neighborhood_stats(spark: SparkSession, folder: str, size: str = "5 minutes") -> DataFrame:
    """Five-minute listing statistics per neighborhood on event time."""
    rows = dec.decode_listings(messages(spark, folder, dec.LISTING_TOPIC), keep_arrival=True).rows
    return an.neighborhood_stats(rows, an.event_time(rows), size)


def interaction_counts(spark: SparkSession, folder: str, size: str = "10 minutes") -> DataFrame:
    """Ten-minute interaction counts per property on event time."""
    rows = dec.decode_interactions(messages(spark, folder, dec.INTERACTION_TOPIC),
                                   keep_arrival=True).rows
    return an.interaction_counts(rows, an.event_time(rows), size)


def hot_properties(spark: SparkSession, folder: str, size: str = "10 minutes",
                   threshold: int = 5) -> DataFrame:
    """Properties with more than ``threshold`` interactions in a ten-minute window."""
    return an.hot_properties(interaction_counts(spark, folder, size), threshold)


def market_trends(spark: SparkSession, folder: str, size: str = "1 hour",
                  band: float = 0.3) -> DataFrame:
    """Hourly market trend per neighborhood from the mean impact score."""
    rows = dec.decode_market_events(messages(spark, folder, dec.MARKET_EVENT_TOPIC),
                                    keep_arrival=True).rows
    return an.market_trends(rows, an.event_time(rows), size, band)


def significant_price_changes(spark: SparkSession, folder: str,
                              threshold: float = 10.0) -> DataFrame:
    """Price changes whose supplied percentage is beyond ten percent either way."""
    rows = _decoded(spark, folder, dec.PRICE_CHANGE_TOPIC).rows.drop("partition", "offset")
    return an.significant_price_changes(rows, threshold)


def price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Significant price changes graded HIGH, MEDIUM or LOW."""
    return an.price_alerts(significant_price_changes(spark, folder))


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The five analytic results rendered as labelled console lines."""
    return (rp.report_lines(_decoded(spark, folder, dec.LISTING_TOPIC).rows, rp.NEW_LISTING)
            .unionByName(rp.report_lines(price_alerts(spark, folder), rp.PRICE_ALERT))
            .unionByName(rp.report_lines(hot_properties(spark, folder), rp.HOT_PROPERTY))
            .unionByName(rp.report_lines(neighborhood_stats(spark, folder),
                                         rp.NEIGHBORHOOD_STATS))
            .unionByName(rp.report_lines(market_trends(spark, folder), rp.MARKET_TREND)))


def market_event_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count and mean/min/max impact per neighborhood and event type."""
    rows = dec.decode_market_events(messages(spark, folder, dec.MARKET_EVENT_TOPIC),
                                    keep_arrival=True).rows
    return (rows.groupBy(F.to_date(an.event_time(rows)).alias("day"),
                         "neighborhood_id", "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg("impact_score").alias("avg_impact_score"),
                 F.min("impact_score").alias("min_impact_score"),
                 F.max("impact_score").alias("max_impact_score")))


def deduplicated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic table without re-landed rows and resent messages."""
    return ms.deduplicate(messages(spark, folder))


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How far arrival trails the event time, per topic and bucket."""
    return ms.lateness_profile(messages(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages each decoder rejects, by topic and reason."""
    return ms.reject_summary(messages(spark, folder))


def decode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Input, accepted and rejected counts per event topic."""
    return ms.decode_counts(messages(spark, folder))
