"""What was valid when: row versions from change messages, and inventory from repeated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import json_fields as jf
from .cdc import COLUMN_TYPES, ORDER_IMAGE, USER_IMAGE, ChangeField, convert_field, keyed_changes
from .decode import opaque
from .messages import deduplicate
from .sequences import previous_row
from .timeline import latest_until

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
ORDER_FIELDS = [f for f in ORDER_IMAGE if f.name in ("user_id", "quantity", "price", "status")]
CUSTOMER_FIELDS = [f for f in USER_IMAGE if f.name in ("name", "email")]


def row_history(raw: DataFrame) -> DataFrame:
    """Every version of every row with the period in which it was valid, from an unordered log of change
    messages with repeats.

    Of several changes of a record in one millisecond the last counts. A version ends where the record's next
    change begins; a delete ends it without a version of its own. Messages without an integer id are left out.
    """
    changes = keyed_changes(deduplicate(raw)).withColumnRenamed("event_ms", "valid_from_ms")
    last = (changes.groupBy("table_name", "record_id", "valid_from_ms")
            .agg(F.max_by(F.struct("operation", "data"), F.struct("timestamp", "partition", "offset")).alias("v")))
    # Seen from the end, the next change of a record is the one before.
    back = last.withColumns({"_record": F.concat_ws(":", "table_name", "record_id"), "_back": -F.col("valid_from_ms")})
    linked = previous_row(back, "_record", ["_back"], F.floor(F.col("_back") / DAY_MS), ["valid_from_ms"])
    return (linked.where(F.coalesce(F.col("v.operation") != "d", F.lit(True)))
            .select("table_name", "record_id", "v.data", "v.operation", "valid_from_ms", F.col("prev_valid_from_ms").alias("valid_to_ms")))


def snapshot_inventory(snapshots: DataFrame, neighborhoods: DataFrame, days: int = 7) -> DataFrame:
    """Active listings of every neighborhood in every export, and the change since the export exactly
    ``days`` days earlier; null where there is none, so a missing export is never bridged."""
    exports = [r[0] for r in snapshots.select("snapshot_at").distinct().collect()]  # one value per export
    calendar = neighborhoods.select(F.col("id").alias("neighborhood_id"), F.explode(
        F.array(*map(F.lit, exports)).cast("array<timestamp_ntz>")).alias("snapshot_at"))
    active = (snapshots.where("is_active and listing_date <= snapshot_at")
              .groupBy("snapshot_at", "neighborhood_id").agg(F.count_distinct("id").alias("n")))
    seconds = F.unix_seconds(F.col("snapshot_at").cast("timestamp"))
    before = (Window.partitionBy("neighborhood_id").orderBy(seconds).rangeBetween(-days * 86_400, -days * 86_400))
    count = F.coalesce("n", F.lit(0)).cast("int")
    return (calendar.join(active, ["snapshot_at", "neighborhood_id"], "left")
            .select("snapshot_at", "neighborhood_id", count.alias("active_listings"))
            .withColumn("inventory_change_7d", F.col("active_listings") - F.max("active_listings").over(before)))


def _with_fields(versions: DataFrame, fields: list[ChangeField]) -> DataFrame:
    """Row versions with some fields of their data as typed columns; null where one doesn't convert."""
    parsed = versions.withColumn("_parsed", jf.parse(F.col("data"))).withColumn("_obj", jf.as_object(F.col("_parsed")))
    raw = parsed.select("*", *[jf.field(F.col("_obj"), f.name).alias(f"_raw_{f.name}") for f in fields])
    kinds = raw.select("*", *[jf.kind_of(F.col(f"_raw_{f.name}")).alias(f"_kind_{f.name}") for f in fields])
    values = [convert_field(F.col(f"_raw_{f.name}"), f.kind, jf.written(F.col("data"), f"$.{f.name}"), F.col(f"_kind_{f.name}"))[0]
              .cast(COLUMN_TYPES[f.kind]).alias(f.name) for f in fields]
    return kinds.select("record_id", "valid_from_ms", "valid_to_ms", opaque(*values))


def order_lifecycle(orders: DataFrame, users: DataFrame) -> DataFrame:
    """One row per order: its value, when it reached each status, and the customer as they were when it was placed.

    ``orders`` and ``users`` are the versions that ``row_history`` gives for the two tables. The customer is
    looked up on a time line, so neither a customer with very many orders nor one with very many versions
    gathers in one task.
    """
    own, start = _with_fields(orders, ORDER_FIELDS), F.col("valid_from_ms")

    def reached(status: str):
        return F.min(F.when(F.col("status") == status, start)).alias(f"{status}_ms")

    placed = (own.groupBy(F.col("record_id").alias("order_id"))
              .agg(F.min(start).alias("at_ms"), F.min_by(F.struct("user_id"), start).alias("first"),
                   F.max_by(F.struct("quantity", "price", "status"), start).alias("last"),
                   *map(reached, ("processing", "completed", "cancelled")))
              # Orders without a customer meet nobody, each under a name of its own.
              .withColumn("who", F.coalesce(F.col("first.user_id").cast("string"), F.concat(F.lit("order "), "order_id"))))
    known = _with_fields(users, CUSTOMER_FIELDS).select(
        F.col("record_id").cast("string").alias("who"), start.alias("at_ms"), "valid_to_ms", F.struct("name", "email", F.col("valid_to_ms").alias("until")).alias("customer"))
    found = latest_until(placed, known, "who", "at_ms", "valid_to_ms", "customer", F.floor(F.col("at_ms") / HOUR_MS))
    valid = F.col("customer.until").isNull() | (F.col("customer.until") > F.col("at_ms"))
    return found.select("order_id", "first.user_id", F.when(valid, F.col("customer.name")).alias("customer_name"),
                        F.when(valid, F.col("customer.email")).alias("customer_email"),
                        (F.col("last.quantity") * F.col("last.price")).cast("decimal(20,2)").alias("amount"), "last.status",
                        F.col("at_ms").alias("placed_ms"), "processing_ms", "completed_ms", "cancelled_ms")


def time_on_market(snapshots: DataFrame) -> DataFrame:
    """The share of listings still on the market at each age in days, by property type (product-limit estimate).

    A listing is followed from its first active export. It counts as delisted at the export after its last
    active one; if there is none, it was still listed when last seen and only leaves the ones at risk.
    """
    exports = snapshots.select("snapshot_at").distinct()  # one row per export
    following = exports.select(F.col("snapshot_at").alias("seen_last"), F.lead("snapshot_at").over(Window.orderBy("snapshot_at")).alias("gone_at"))
    listed = (snapshots.where("is_active and listing_date <= snapshot_at").groupBy("id")
              .agg(F.min_by(F.struct("property_type_id", "listing_date"), "snapshot_at").alias("f"),
                   F.min("snapshot_at").alias("seen_first"), F.max("snapshot_at").alias("seen_last"))
              .join(F.broadcast(following), "seen_last"))
    ages = listed.select("f.property_type_id", F.datediff("seen_first", "f.listing_date").alias("a"),
                         F.datediff(F.coalesce("gone_at", "seen_last"), "f.listing_date").alias("b"), F.col("gone_at").isNotNull().cast("bigint").alias("gone"))
    # Each listing enters after age a and leaves after age b.
    marks = ages.where("a < b").selectExpr("property_type_id", """inline(array(
        named_struct('age_days', a, 'change', 1, 'delisted', 0L), named_struct('age_days', b, 'change', -1, 'delisted', gone)))""")
    # One row per type and day from here on.
    days = marks.groupBy("property_type_id", "age_days").agg(F.sum("change").alias("change"), F.sum("delisted").alias("delisted"))
    by_age = Window.partitionBy("property_type_id").orderBy("age_days")
    risk = days.withColumn("at_risk", F.sum("change").over(by_age.rowsBetween(Window.unboundedPreceding, -1))).where("delisted > 0")
    return risk.select("property_type_id", "age_days", "at_risk", "delisted",
                       F.product(1 - F.col("delisted") / F.col("at_risk")).over(by_age).alias("still_listed"))
