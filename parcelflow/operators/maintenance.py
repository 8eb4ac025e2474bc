"""Table maintenance: insert-if-absent, keyed upserts, applying updates, constraint checks.

Every operation returns the whole new table as a DataFrame; storing it is the caller's choice
(see ``sources.sinks.commit_version``). Each is idempotent: applying the same input twice gives
the same table as applying it once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.numbers import half_up_decimal
from .joins import one_per_key, small_side
from .views import LISTING_COLUMNS, ts_literal


def _int_text(c: Column) -> Column:
    """Integer text as an int; NULL when the text is not an integer."""
    return F.when(c.rlike(r"^\s*[-+]?[0-9]+\s*$"), F.trim(c).try_cast("int"))


def listing_rows(messages: DataFrame, now: str | dt.datetime) -> DataFrame:
    """Decoded listing messages converted to listing-table columns (without ``id``).

    Ids become integers (NULL when not integer text); money, bathrooms and coordinates are
    rounded half-up from the exact double to the column's scale. New rows are listed at
    ``now`` and active.
    """
    return messages.select(
        "property_id",
        _int_text(F.col("neighborhood_id")).alias("neighborhood_id"),
        _int_text(F.col("property_type_id")).alias("property_type_id"),
        half_up_decimal(F.col("price"), 12, 2).alias("price"),
        "bedrooms",
        half_up_decimal(F.col("bathrooms"), 3, 1).alias("bathrooms"),
        "square_feet", "lot_size_sqft", "year_built",
        ts_literal(now).alias("listing_date"),
        F.lit(True).alias("is_active"),
        half_up_decimal(F.col("latitude"), 10, 8).alias("latitude"),
        half_up_decimal(F.col("longitude"), 11, 8).alias("longitude"))


def assign_ids(df: DataFrame, start: int, order: str) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` without a single-task window.

    Rows are range-partitioned and sorted by ``order``; ``monotonically_increasing_id`` then
    holds the partition index (high bits) and the position inside the partition (low 33
    bits). The numbered rows are checkpointed to the shared checkpoint folder, so the count
    per partition and the rows themselves come from one materialization (re-running the
    range shuffle could lay rows out differently). Each partition then adds the row count of
    the partitions before it, taken from one small row per partition.
    """
    mono = F.monotonically_increasing_id()
    local = (df.repartitionByRange(order).sortWithinPartitions(order)
             .select("*", F.shiftright(mono, 33).alias("_part"),
                     mono.bitwiseAND(F.lit((1 << 33) - 1)).alias("_n"))
             .checkpoint(eager=True))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn("id", (F.lit(start) + F.col("_before") + F.col("_n") + 1).cast("bigint"))
            .drop("_part", "_n", "_before"))


def _max_id(stored: DataFrame) -> int:
    """The largest stored id (0 for an empty table): a one-row aggregate."""
    return stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str, order: Column,
                     defaults: dict[str, Column] | None = None) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: rows of ``incoming`` whose key is not in
    ``target`` are added, the first per key by ``order``; target rows never change.

    Columns missing from ``incoming`` take ``defaults`` (else NULL). Inserting the same rows
    twice gives the same table as once.
    """
    first = one_per_key(incoming.where(F.col(key).isNotNull()), key, order)
    new = first.join(target.select(key), key, "left_anti")
    for c, value in (defaults or {}).items():
        if c not in new.columns:
            new = new.withColumn(c, value)
    return target.unionByName(new.select(*[F.col(c) if c in new.columns else F.lit(None).cast(t).alias(c)
                                           for c, t in target.dtypes]))


def keyed_update(target: DataFrame, updates: DataFrame, key: str, order: Column,
                 columns: list[str], touch_at: Column | None = None,
                 touched: str = "updated_at") -> DataFrame:
    """``UPDATE ... WHERE key = ...`` for many keys at once: each target row with updates
    takes ``columns`` from its last update by ``order``; unknown keys are ignored.

    With ``touch_at`` every matched row also gets ``touched = touch_at``, as a row trigger
    stamping the modification time does, even when no value changes.
    """
    last = one_per_key(updates.where(F.col(key).isNotNull()), key, order, last=True).select(
        key, *[F.col(c).alias("_u_" + c) for c in columns], F.lit(True).alias("_matched"))
    joined = target.join(last, key, "left")
    out = joined
    for c in columns:
        out = out.withColumn(c, F.when(F.col("_matched"), F.col("_u_" + c)).otherwise(F.col(c)))
    if touch_at is not None:
        out = out.withColumn(touched, F.when(F.col("_matched"), touch_at).otherwise(F.col(touched)))
    return out.select(*target.columns)


def insert_new_listings(stored: DataFrame, decoded: DataFrame, now: str | dt.datetime) -> DataFrame:
    """Stored listings plus one new row per unknown property, from its first message by
    (timestamp, partition, offset), NULL times first. Stored rows never change."""
    incoming = decoded.where(F.col("property_id").isNotNull())
    first = one_per_key(incoming, "property_id", F.struct("timestamp", "partition", "offset"))
    new = (listing_rows(first, now)
           .join(stored.select("property_id"), "property_id", "left_anti"))
    new = assign_ids(new, _max_id(stored), "property_id")
    return insert_if_absent(stored.select(*LISTING_COLUMNS), new, "property_id", F.col("id"))


UPDATED_FIELDS = ["neighborhood_id", "property_type_id", "price", "bedrooms", "bathrooms",
                  "square_feet", "lot_size_sqft", "year_built", "latitude", "longitude"]


def upsert_listings(stored: DataFrame, decoded: DataFrame, now: str | dt.datetime) -> DataFrame:
    """Merge the last message of each property: stored properties take its values (keeping
    id, listing date and activity); unknown properties are inserted as new listings."""
    incoming = decoded.where(F.col("property_id").isNotNull())
    last = one_per_key(incoming, "property_id", F.struct("timestamp", "partition", "offset"),
                       last=True)
    msg = listing_rows(last, now).select(
        "property_id", *[F.col(c).alias("m_" + c) for c in UPDATED_FIELDS + ["listing_date", "is_active"]],
        F.lit(True).alias("_msg"))
    merged = stored.select(*LISTING_COLUMNS, F.lit(True).alias("_stored")).join(
        msg, "property_id", "full_outer")
    is_new = F.col("_stored").isNull()
    out = merged.select(
        "id", "property_id",
        *[F.when(F.col("_msg").isNull(), F.col(c)).otherwise(F.col("m_" + c)).alias(c)
          for c in UPDATED_FIELDS],
        F.when(is_new, F.col("m_listing_date")).otherwise(F.col("listing_date")).alias("listing_date"),
        F.when(is_new, F.col("m_is_active")).otherwise(F.col("is_active")).alias("is_active"),
        is_new.alias("_new"))
    kept = out.where(~F.col("_new")).drop("_new")
    fresh = assign_ids(out.where(F.col("_new")).drop("_new", "id"), _max_id(stored), "property_id")
    return kept.select(*LISTING_COLUMNS).unionByName(fresh.select(*LISTING_COLUMNS))


def apply_price_changes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Each listing takes the new price of its last change by (change_date, id)."""
    updates = (changes.where(F.col("property_id").isNotNull() & F.col("new_price").isNotNull()
                             & F.col("change_date").isNotNull())
               .select("property_id", F.col("new_price").alias("price"), "change_date", "id"))
    return keyed_update(listings.select(*LISTING_COLUMNS), updates, "property_id",
                        F.struct("change_date", "id"), ["price"])


def _id_text(c: str = "id") -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def _rows(df: DataFrame, table: str, rule: str, cond: Column) -> DataFrame:
    return df.where(cond).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                 _id_text().alias("key"))


def _repeated(df: DataFrame, table: str, rule: str, col: str, include_null: bool) -> DataFrame:
    counted = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    cond = F.col("_n") > 1
    if include_null:
        cond = cond | F.col(col).isNull()
    else:
        cond = cond & F.col(col).isNotNull()
    return counted.where(cond).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                      F.coalesce(F.col(col).cast("string"), F.lit("null")).alias("key"))


def _missing_parent(df: DataFrame, table: str, rule: str, col: str, parents: DataFrame) -> DataFrame:
    parent_ids = small_side(parents.select(F.col("id").alias(col)).distinct())
    return (df.where(F.col(col).isNotNull()).join(parent_ids, col, "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    _id_text().alias("key")))


def constraint_violations(listings: DataFrame, neighborhoods: DataFrame, types: DataFrame,
                          changes: DataFrame, interactions: DataFrame) -> DataFrame:
    """Rows breaking the declared not-null, primary-key, unique and foreign-key rules."""
    parts = [
        _repeated(listings, "property_listings", "pk_id", "id", include_null=True),
        _rows(listings, "property_listings", "not_null_property_id", F.col("property_id").isNull()),
        _rows(listings, "property_listings", "not_null_price", F.col("price").isNull()),
        _repeated(listings, "property_listings", "unique_property_id", "property_id", include_null=False),
        _missing_parent(listings, "property_listings", "fk_neighborhood", "neighborhood_id", neighborhoods),
        _missing_parent(listings, "property_listings", "fk_property_type", "property_type_id", types),
    ]
    for name, df in (("price_changes", changes), ("property_interactions", interactions)):
        parts.append(_repeated(df, name, "pk_id", "id", include_null=True))
        parts.append(_rows(df, name, "not_null_property_id", F.col("property_id").isNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
