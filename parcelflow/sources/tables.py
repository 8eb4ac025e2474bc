"""Stored tables: the dimension and fact tables, topic envelopes, change messages, snapshots.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of files). Reads are lazy,
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NEIGHBORHOODS = "neighborhoods"
PROPERTY_TYPES = "property_types"
LISTINGS = "property_listings"
PRICE_CHANGES = "price_changes"
INTERACTIONS = "property_interactions"
ESTATE_MESSAGES = "estate_messages"
CHANGE_MESSAGES = "change_messages"
SNAPSHOTS = "property_snapshots"
LISTING_SNAPSHOTS = "listing_snapshots"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name from a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table from an operational database over JDBC.

    Large tables should pass a numeric ``partition_column`` with bounds so the read is split
    into ``num_partitions`` parallel range queries instead of one task.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()
