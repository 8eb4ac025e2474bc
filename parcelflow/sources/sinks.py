"""Sinks: versioned table replacement, append sinks and the labelled console feed.

Plain Parquet has no transactions, so a table that must be replaced atomically is kept as a
sequence of immutable versions ``<base>/v=<n>``. A writer fills a new version folder; the
version becomes visible once Spark's job commit has written its ``_SUCCESS`` marker. Readers
always take the newest committed version, so they see the old or the new contents, never a
mix, and a failed write leaves no visible trace.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def _versions(spark: SparkSession, base: str, committed_only: bool) -> list[int]:
    fs, hpath = file_system(spark, base)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not committed_only or fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    """Numbers of the committed versions under ``base``, ascending."""
    return _versions(spark, base, committed_only=True)


def version_path(base: str, n: int) -> str:
    return f"{base.rstrip('/')}/v={n}"


def commit_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``base`` and return its path.

    Two writers racing for one version number cannot mix rows: the second finds the folder
    taken and fails instead of overwriting; it can simply retry.
    """
    spark = df.sparkSession
    # Number past every folder, committed or not: a write that failed part-way leaves an
    # uncommitted folder that readers ignore and that must not block the next attempt.
    versions = _versions(spark, base, committed_only=False)
    path = version_path(base, (versions[-1] + 1) if versions else 1)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, base: str) -> DataFrame:
    """The newest committed version of the table at ``base``."""
    versions = committed_versions(spark, base)
    if not versions:
        raise FileNotFoundError(f"no committed version under {base}")
    return spark.read.parquet(version_path(base, versions[-1]))


def replace_dates(df: DataFrame, base: str, column: str, dates: Sequence[dt.date]) -> None:
    """Replace the rows of some ``dates`` in a table kept by date; dates without rows become empty.

    The rows are written first and count once the list of dates that they replace is stored, so readers see
    the old or the new rows of a date.
    """
    version = int(commit_version(df, f"{base}/rows", [column]).rsplit("=", 1)[1])
    replaced = df.sparkSession.createDataFrame([(d, version) for d in dates], "date date, version int")
    append_table(replaced.coalesce(1), f"{base}/dates")


def read_dates(spark: SparkSession, base: str, column: str, schema: StructType) -> DataFrame:
    """The current rows of every date of a table written by ``replace_dates``."""
    newest = spark.read.parquet(f"{base}/dates").groupBy("date").agg(F.max("version")).collect()  # one row per date
    current = {f"v={version}/{column}={date}" for date, version in newest}
    fs, pattern = file_system(spark, f"{base}/rows/v=*/{column}=*")
    found = [status.getPath().toString() for status in fs.globStatus(pattern) or []]
    folders = [path for path in found if "/".join(path.rsplit("/", 2)[1:]) in current]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{base}/rows").parquet(*folders).select(*schema.names)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a table, creating it when absent."""
    df.write.mode("append").format(fmt).save(path)


def stream_to_table(df: DataFrame, table: str, checkpoint: str, fmt: str = "parquet"):
    """A streaming append into a catalog table, created when absent; the checkpoint and the
    sink's commit log deliver each micro-batch once."""
    return (df.writeStream.format(fmt).outputMode("append")
            .option("checkpointLocation", checkpoint).toTable(table))


def console_feed(lines: DataFrame, checkpoint: str, show: Callable[[str], None] = print):
    """Print every line of a streaming feed of ``(label, line)`` rows. Each executor prints its own
    rows to its console, so the feed has no size limit; a restarted feed resumes where it stopped."""
    return (lines.select("line").writeStream.foreach(lambda row: show(row.line))
            .option("checkpointLocation", checkpoint).outputMode("append"))
