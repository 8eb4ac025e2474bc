"""Listing, price-change and interaction tables that live topics keep current, and the property feature
table built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.numbers import half_up_decimal
from ..operators import decode as dec
from ..operators.features import FeatureSet
from ..operators.joins import one_per_key
from ..operators.maintenance import upsert_listings
from ..session import prepare
from ..sources.sinks import commit_version, committed_versions, read_current
from ..sources.tables import INTERACTIONS, LISTINGS, NEIGHBORHOODS, PRICE_CHANGES
from ..sources.topics import INTERACTION_TOPIC, LISTING_TOPIC, PRICE_CHANGE_TOPIC, spread, stream_envelopes
from .jobs import RunFolder, stored

FEATURES = "property_features"
TABLE_TOPICS = {LISTINGS: LISTING_TOPIC, PRICE_CHANGES: PRICE_CHANGE_TOPIC, INTERACTIONS: INTERACTION_TOPIC}
# Rows from messages get ids above all stored ones, in the order of partition and offset.
FIRST_ID, IDS_PER_PARTITION = 1 << 62, 1 << 44


def _accepted(run: RunFolder, table: str) -> DataFrame:
    """The valid messages for one table so far, each once: of repeated messages the earliest copy.

    Batches are merged here and not as they come, so their bounds never matter.
    """
    fields = dec.TOPIC_FIELDS[TABLE_TOPICS[table]]
    types = [f"{f.column} {dec.column_type(f)}" for f in fields]
    rows = stored(run.spark, run.out(f"messages_{table}"), ", ".join(
        [*types, "partition int", "offset bigint", f"{dec.ARRIVAL} timestamp", "message string", "batch_id bigint"]))
    return one_per_key(rows.where(F.col("property_id").isNotNull()), "message", F.struct(dec.ARRIVAL, "partition", "offset"))


def _added(base: DataFrame, messages: DataFrame, values: dict) -> DataFrame:
    """Rows of a fact table followed by those from messages, with columns as in the stored table."""
    number = F.lit(FIRST_ID) + F.col("partition") * F.lit(IDS_PER_PARTITION) + F.col("offset")
    found = {"id": number, **values}
    return base.unionByName(messages.select(*[found.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in base.schema]))


def refresh(run: RunFolder, base: dict[str, DataFrame], as_of: dt.datetime) -> None:
    """Store new versions of the three tables and of the features at ``as_of``."""
    changes, visits = _accepted(run, PRICE_CHANGES), _accepted(run, INTERACTIONS)
    tables = {
        LISTINGS: upsert_listings(base[LISTINGS], _accepted(run, LISTINGS), as_of),
        PRICE_CHANGES: _added(base[PRICE_CHANGES], changes, {
            "change_date": F.col("timestamp"), "old_price": half_up_decimal(F.col("old_price"), 12, 2),
            "new_price": half_up_decimal(F.col("new_price"), 12, 2)}),
        INTERACTIONS: _added(base[INTERACTIONS], visits, {"interaction_date": F.col("timestamp")}),
    }
    for name, table in tables.items():
        commit_version(table, run.out(name))
    current = [read_current(run.spark, run.out(name)) for name in tables]
    commit_version(FeatureSet(*current, base[NEIGHBORHOODS], [as_of]).property_features().drop("as_of"), run.out(FEATURES))


def keep_features(spark: SparkSession, source: str | DataFrame, run: RunFolder, base: dict[str, DataFrame],
                  as_of: dt.datetime) -> dict[str, str]:
    """Read the three topics as a stream and, after every batch, replace the tables and the features.

    ``base`` holds the stored tables to start from and the neighborhoods. Returns the folders of the three
    tables, of the features (read them with ``read_current``) and of the quarantine. Messages are decoded
    once and kept under their batch, which a repeated batch overwrites; the tables follow from all messages
    kept so far. So neither the bounds of batches nor stops and restarts change the result.
    """
    prepare(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch, spark.sparkContext.defaultParallelism)
        for table, topic in TABLE_TOPICS.items():
            fields = dec.TOPIC_FIELDS[topic]
            judged = dec.judge(batch.where(F.col("topic") == topic), fields).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
            try:
                message = F.sha2(F.to_json(F.struct("key", "value")), 256).alias("message")
                for name, rows in ((f"messages_{table}", judged.where("reason is null").select(*dec.typed_columns(fields), dec.ARRIVAL, message, "batch_id")),
                                   ("quarantine", judged.where("reason is not null").select("partition", "offset", "key", "value", dec.ARRIVAL, "reason", "topic", "batch_id"))):
                    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                     .partitionBy(*(["topic"] if name == "quarantine" else []), "batch_id").parquet(run.out(name)))
            finally:
                judged.unpersist()
        refresh(run, base, as_of)

    run.run(stream_envelopes(spark, source, list(TABLE_TOPICS.values())).writeStream.foreachBatch(write)
            .option("checkpointLocation", run.checkpoint("feature_store")))
    if not committed_versions(spark, run.out(FEATURES)):  # no message yet
        refresh(run, base, as_of)
    return {name: run.out(name) for name in (*TABLE_TOPICS, FEATURES, "quarantine")}
