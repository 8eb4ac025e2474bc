"""Session-level settings shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Set what every job relies on, whatever the cluster's defaults are.

    - The time zone is UTC: event times in the messages are zone-less wall-clock values that the
      jobs treat as UTC instants.
    - A JSON object may repeat a key; its last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, landed tables and lineage cuts go here, so they survive the loss of
    any executor. The folder must be on storage every node can reach; the library never picks
    a machine-local folder by itself.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by the cluster "
            "(SparkContext.setCheckpointDir) before running jobs that write state or tables"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/parcelflow-runs/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table into the shared checkpoint folder and read again. Unlike a
    checkpoint, it is compressed, and the shuffle files that it took are removed at once instead of some time
    later, so that the steps of a large job don't add up on the executors' disks."""
    spark, name = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = run_dir(spark, "step"), spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        df.select("*").write.parquet(path)
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
    return spark.read.schema(df.schema).parquet(path)
