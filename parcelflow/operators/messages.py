"""Jobs over raw topic envelopes that do not decode the payload: de-duplication, lateness
profiling, reject accounting, landing and archiving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import json_fields as jf
from ..functions.text import iso_instant, or_null
from .analytics import assign_fixed_windows
from .decode import judge_all


def deduplicate(envelopes: DataFrame) -> DataFrame:
    """One row per distinct (topic, key, value): the earliest copy by (arrival, partition,
    offset). NULL keys and values compare equal. Idempotent: its own output is unchanged."""
    first = F.min_by(F.struct("partition", "offset", "timestamp"),
                     F.struct("timestamp", "partition", "offset")).alias("m")
    return (envelopes.groupBy("topic", "key", "value").agg(first)
            .select("topic", "key", "value", F.col("m.partition").alias("partition"),
                    F.col("m.offset").alias("offset"), F.col("m.timestamp").alias("timestamp")))


def message_event_time(value: Column) -> Column:
    """The top-level ``timestamp`` field of a JSON-object value, read as a UTC instant;
    NULL when the value is not an object or the field is missing or unparsable."""
    obj = jf.as_object(jf.parse(value))
    t, _ = jf.convert(jf.field(obj, "timestamp"), "timestamp")
    return t


LATENESS_BUCKETS = [("0-1m", 60), ("1-5m", 300), ("5-60m", 3600), ("1-24h", 86400)]


def lateness_profile(envelopes: DataFrame) -> DataFrame:
    """Per topic and lateness bucket: rows and the largest lateness in whole seconds.

    Lateness is arrival minus the event time carried in the message.
    """
    event = message_event_time(F.col("value"))
    lateness = F.unix_micros(F.col("timestamp")) - F.unix_micros(event)
    bucket = F.when(event.isNull(), F.lit("no_event_time")).when(lateness < 0, F.lit("ahead"))
    for name, seconds in LATENESS_BUCKETS:
        bucket = bucket.when(lateness < seconds * 1_000_000, F.lit(name))
    bucket = bucket.otherwise(F.lit("over_24h"))
    return (envelopes.select("topic", bucket.alias("bucket"), lateness.alias("lateness"))
            .groupBy("topic", "bucket")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("lateness").alias("max_micros"))
            .select("topic", "bucket", "rows",
                    F.expr("max_micros div 1000000").alias("max_lateness_seconds")))


def reject_summary(envelopes: DataFrame) -> DataFrame:
    """Rejected messages per topic and first failing reason, as judged by each topic's decoder."""
    return (judge_all(envelopes).where(F.col("reason").isNotNull())
            .groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("rejected")))


def decode_counts(envelopes: DataFrame) -> DataFrame:
    """Per event topic: input rows, accepted and rejected by its decoder."""
    return (judge_all(envelopes).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("input_rows"),
                 F.count_if(F.col("reason").isNull()).alias("accepted"),
                 F.count_if(F.col("reason").isNotNull()).alias("rejected")))


def landing_reason(value: Column) -> Column:
    """Why a value cannot be landed as a JSON object (NULL when it can)."""
    parsed = jf.parse(value)
    return (F.when(value.isNull() | (value == ""), F.lit("empty"))
            .when(parsed.isNull(), F.lit("malformed"))
            .when(jf.as_object(parsed).isNull(), F.lit("not_object")))


LANDED_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def split_landing(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split envelopes into landable rows (any JSON object, fields kept as text) and rejects."""
    judged = envelopes.withColumn("reason", landing_reason(F.col("value")))
    kept = judged.where(F.col("reason").isNull()).select(*LANDED_COLUMNS)
    rejects = judged.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "reason")
    return kept, rejects


def archive_lines(envelopes: DataFrame, size: str = "30 seconds") -> DataFrame:
    """``[<arrival instant>] Key: <k>, Value: <v>`` per message, with its arrival window."""
    line = F.concat(F.lit("["), iso_instant(F.col("timestamp")), F.lit("] Key: "),
                    or_null(F.col("key")), F.lit(", Value: "), or_null(F.col("value")))
    return (assign_fixed_windows(envelopes.select(line.alias("line"), "timestamp"),
                                 F.col("timestamp"), size)
            .select("window_start", "window_end", "line"))
