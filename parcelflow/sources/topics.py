"""Topic envelopes: ``(topic, key, value, partition, offset, timestamp)``.

A topic is read either from a message broker (the Kafka source, when its package is on the
classpath) or from a table of landed envelopes. Both give the same columns, so every decoder
and job downstream is source-agnostic. Batch and streaming reads share one schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

ENVELOPE = StructType([
    StructField("topic", StringType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

LISTING_TOPIC = "property-listings"
PRICE_CHANGE_TOPIC = "price-changes"
INTERACTION_TOPIC = "property-interactions"
MARKET_EVENT_TOPIC = "market-events"
EVENT_TOPICS = (LISTING_TOPIC, PRICE_CHANGE_TOPIC, INTERACTION_TOPIC, MARKET_EVENT_TOPIC)

USER_CHANGE_TOPIC = "cdc.public.users"
ORDER_CHANGE_TOPIC = "cdc.public.orders"
PRODUCT_CHANGE_TOPIC = "cdc.public.products"
CHANGE_TOPICS = (USER_CHANGE_TOPIC, ORDER_CHANGE_TOPIC, PRODUCT_CHANGE_TOPIC)


def _only(df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    df = df.select(*ENVELOPE_COLUMNS)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df


def read_envelopes(spark: SparkSession, path: str, topics: Sequence[str] | None = None,
                   min_partitions: int | None = None) -> DataFrame:
    """Batch read of a landed envelope table, restricted to some topics.

    The topic filter is pushed into the Parquet scan. Decoding JSON is CPU-bound, so when the
    scan yields fewer than ``min_partitions`` partitions (a small table stored as one row
    group) the rows are spread over ``min_partitions`` tasks by a hash of (partition, offset),
    which is even and needs no sort; a large table already has more splits than that and is
    left alone.
    """
    return spread(_only(spark.read.schema(ENVELOPE).parquet(path), topics), min_partitions)


def spread(df: DataFrame, min_partitions: int | None) -> DataFrame:
    """Spread envelopes over ``min_partitions`` tasks by a hash of (partition, offset) when
    they come in fewer partitions (a batch DataFrame only); even, and needs no sort."""
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions, "partition", "offset")
    return df


def stream_envelopes(spark: SparkSession, source: str | DataFrame, topics: Sequence[str] | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes of some topics from any stream of envelopes, such as ``kafka_stream``, or from a
    landed envelope table, whose new files become new micro-batches.

    A table is a folder of Parquet files or a single ``*.parquet`` file.
    """
    if isinstance(source, DataFrame):
        return _only(source, topics)
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.rstrip("/").endswith(".parquet") and _is_file(spark, source):
        parent, name = source.rstrip("/").rsplit("/", 1)
        df = reader.option("pathGlobFilter", name).parquet(parent)
    else:
        df = reader.parquet(source)
    return _only(df, topics)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                 starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """Streaming read of topics from a broker as envelopes.

    With a checkpoint, a restarted query resumes from its committed offsets; a new query starts
    at ``starting_offsets`` ("latest" by default, "earliest" to replay).
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition", "offset", "timestamp")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
