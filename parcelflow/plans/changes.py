"""Jobs over change messages and table exports: change logs, audits, folds and diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cdc, history
from ..session import run_dir, prepare
from ..sources.sinks import append_table, commit_version, read_current
from ..sources.tables import CHANGE_MESSAGES, LISTING_SNAPSHOTS, SNAPSHOTS, read_table, table_path
from ..sources.topics import CHANGE_TOPICS, ORDER_CHANGE_TOPIC, USER_CHANGE_TOPIC, read_envelopes


def change_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages of the three change topics (users, orders, products)."""
    prepare(spark)
    return read_envelopes(spark, table_path(folder, CHANGE_MESSAGES), CHANGE_TOPICS)


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly full exports of the properties table."""
    prepare(spark)
    return read_table(spark, folder, SNAPSHOTS)


def user_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every user row change as a typed log row."""
    return cdc.user_log(cdc.typed_users(change_messages(spark, folder)).rows)


def normalized_changes(spark: SparkSession, folder: str, now_ms: int | None = None) -> DataFrame:
    """Any change message as a generic record (table, operation, id, data, event ms)."""
    return cdc.normalize(change_messages(spark, folder), now_ms).drop("_has_ts")


def change_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of row changes per table and operation."""
    return cdc.change_rates(cdc.normalize(change_messages(spark, folder)))


def user_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit records of user changes with a JSON body of id, name and email."""
    return cdc.audit_users(cdc.typed_users(change_messages(spark, folder)).rows)


def order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit records of order changes with a JSON body of the order's fields."""
    return cdc.audit_orders(cdc.typed_orders(change_messages(spark, folder)).rows)


def product_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit records of product changes with a JSON body of the product's fields."""
    return cdc.audit_products(cdc.typed_products(change_messages(spark, folder)).rows)


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """User, order and product audit records appended to one stored log (duplicates kept)."""
    raw = change_messages(spark, folder)
    path = run_dir(spark, "audit-log")
    records = (cdc.audit_users(cdc.typed_users(raw).rows)
               .unionByName(cdc.audit_orders(cdc.typed_orders(raw).rows))
               .unionByName(cdc.audit_products(cdc.typed_products(raw).rows)))
    append_table(records, path)
    return spark.read.schema(records.schema).parquet(path)


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current row image of every user, order and product, stored as a new table version."""
    base = run_dir(spark, "current-state")
    commit_version(cdc.current_state(change_messages(spark, folder)), base)
    return read_current(spark, base)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Creates, updates and deletes between consecutive property exports."""
    return cdc.snapshot_diff(snapshots(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of a property's exported price."""
    return cdc.price_history(snapshots(spark, folder))


def row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every user, order and product with the period in which it was valid."""
    return history.row_history(change_messages(spark, folder))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: its value, when it reached each status, and its customer at the time of ordering."""
    raw = change_messages(spark, folder)
    orders, users = (history.row_history(raw.where(raw["topic"] == topic)) for topic in (ORDER_CHANGE_TOPIC, USER_CHANGE_TOPIC))
    return history.order_lifecycle(orders, users)


def time_on_market(spark: SparkSession, folder: str) -> DataFrame:
    """The share of listings still on the market at each age, by property type."""
    prepare(spark)
    return history.time_on_market(read_table(spark, folder, LISTING_SNAPSHOTS))
