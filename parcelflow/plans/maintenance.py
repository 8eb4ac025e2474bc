"""Table maintenance jobs. Each computes the new table and stores it as a new committed
version under a run folder in the shared checkpoint folder, then returns the stored rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import maintenance as mt
from ..session import run_dir, prepare
from ..sources import sinks
from ..sources import tables as tb
from . import events

DEFAULT_NOW = dt.datetime(2026, 3, 31, 0, 0, 0)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return tb.read_table(spark, folder, name)


def reload_dimensions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the stored neighborhood and property-type tables with the source rows.

    Each table gets a new committed version; readers switch from the old version to the new
    one at once. Returns the reloaded neighborhoods.
    """
    target = target or run_dir(spark, "dimensions")
    for name in (tb.NEIGHBORHOODS, tb.PROPERTY_TYPES):
        sinks.commit_version(_table(spark, folder, name), f"{target}/{name}")
    return sinks.read_current(spark, f"{target}/{tb.NEIGHBORHOODS}")


def _store(spark: SparkSession, df: DataFrame, label: str, target: str | None) -> DataFrame:
    base = target or run_dir(spark, label)
    sinks.commit_version(df, base)
    return sinks.read_current(spark, base)


def land_new_listings(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                      target: str | None = None) -> DataFrame:
    """Insert listings of unknown properties from the listing topic; stored rows win."""
    table = mt.insert_new_listings(_table(spark, folder, tb.LISTINGS),
                                   events.decoded_listings(spark, folder), now)
    return _store(spark, table, "listings-landed", target)


def upsert_listings(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                    target: str | None = None) -> DataFrame:
    """Merge the latest message of each property into the listing table."""
    table = mt.upsert_listings(_table(spark, folder, tb.LISTINGS),
                               events.decoded_listings(spark, folder), now)
    return _store(spark, table, "listings-merged", target)


def apply_price_changes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Set each listing's price to the new price of its latest recorded change."""
    table = mt.apply_price_changes(_table(spark, folder, tb.LISTINGS),
                                   _table(spark, folder, tb.PRICE_CHANGES))
    return _store(spark, table, "listings-repriced", target)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the declared rules of the listing tables."""
    return mt.constraint_violations(
        _table(spark, folder, tb.LISTINGS), _table(spark, folder, tb.NEIGHBORHOODS),
        _table(spark, folder, tb.PROPERTY_TYPES), _table(spark, folder, tb.PRICE_CHANGES),
        _table(spark, folder, tb.INTERACTIONS))
