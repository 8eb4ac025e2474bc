"""Relational views over listings, their facts and dimensions.

Dimension tables (neighborhoods, property types) are small and broadcast after a row-count
check; listings are joined to facts on ``property_id`` with one listing per property.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.numbers import half_up_decimal, round_decimal
from .joins import one_per_key, small_side

LISTING_COLUMNS = ["id", "property_id", "neighborhood_id", "property_type_id", "price",
                   "bedrooms", "bathrooms", "square_feet", "lot_size_sqft", "year_built",
                   "listing_date", "is_active", "latitude", "longitude"]


def ts_literal(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal (``timestamp_ntz``)."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def listing_per_property(listings: DataFrame, *columns: str) -> DataFrame:
    """One listing per ``property_id`` (the smallest ``id`` when a property is stored twice),
    carrying only ``columns`` (all when none are named) through the shuffle."""
    keep = ["property_id", "id", *[c for c in columns if c not in ("property_id", "id")]] if columns \
        else listings.columns
    return one_per_key(listings.where(F.col("property_id").isNotNull()).select(*keep), "property_id", "id")


def neighborhood_lookup(neighborhoods: DataFrame) -> DataFrame:
    return small_side(neighborhoods.select(
        F.col("id").alias("neighborhood_id"), F.col("name").alias("neighborhood_name"),
        "city", "state"))


def type_lookup(types: DataFrame) -> DataFrame:
    return small_side(types.select(F.col("id").alias("property_type_id"),
                                   F.col("type_name").alias("property_type")))


def active_listings(listings: DataFrame, neighborhoods: DataFrame,
                    types: DataFrame) -> DataFrame:
    """Active listings (``is_active`` true) with known neighborhood and type, plus their names."""
    return (listings.where(F.col("is_active"))
            .join(neighborhood_lookup(neighborhoods), "neighborhood_id", "inner")
            .join(type_lookup(types), "property_type_id", "inner")
            .select(*LISTING_COLUMNS, "neighborhood_name", "city", "state", "property_type"))


def recent_price_changes(changes: DataFrame, listings: DataFrame, neighborhoods: DataFrame,
                         as_of: str | dt.datetime, days: int = 30) -> DataFrame:
    """Changes since midnight ``days`` days before ``as_of``'s date (no upper bound), with
    their listing's neighborhood, amount and percentage."""
    cutoff = F.date_sub(F.to_date(ts_literal(as_of)), days).cast("timestamp_ntz")
    recent = changes.where(F.col("change_date") >= cutoff)
    lst = listing_per_property(listings, "neighborhood_id").select("property_id", "neighborhood_id")
    new, old = F.col("new_price"), F.col("old_price")
    pct = F.try_divide((new - old).cast("double"), old.cast("double")) * 100
    return (recent.join(lst, "property_id", "inner")
            .join(neighborhood_lookup(neighborhoods).select("neighborhood_id", "neighborhood_name"),
                  "neighborhood_id", "inner")
            .select("id", "property_id", "old_price", "new_price", "change_date",
                    "change_reason", "neighborhood_id", "neighborhood_name",
                    (new - old).cast("decimal(13,2)").alias("price_change"),
                    pct.alias("price_change_pct")))


def mean_half_up(c: Column, precision: int, scale: int) -> Column:
    """Mean of a decimal column rounded half-up to ``scale``, from the exact sum and count."""
    total = F.sum(c).cast("decimal(30,8)")
    n = F.count(c).cast("decimal(20,0)")
    return round_decimal(F.try_divide(total, n), precision, scale)


def type_market_summary(active: DataFrame) -> DataFrame:
    """Active listing count, mean price and mean price per square foot per neighborhood and type."""
    per_sqft = F.when(F.col("square_feet") > 0,
                      F.col("price") / F.col("square_feet").cast("decimal(10,0)"))
    return (active.groupBy("neighborhood_id", "property_type", "neighborhood_name", "city")
            .agg(F.count(F.lit(1)).alias("listings"),
                 mean_half_up(F.col("price"), 12, 2).alias("avg_price"),
                 mean_half_up(per_sqft, 10, 2).alias("avg_price_per_sqft"))
            .select("neighborhood_id", "property_type", "neighborhood_name", "city", "listings",
                    "avg_price", "avg_price_per_sqft"))


def with_listing_context(df: DataFrame, listings: DataFrame, neighborhoods: DataFrame,
                         price_name: str = "price") -> DataFrame:
    """Left-join each row to its listing (price, activity, neighborhood) and that
    neighborhood's name and city; unmatched parts stay NULL."""
    lst = listing_per_property(listings, "price", "is_active", "neighborhood_id").select(
        "property_id", F.col("price").alias(price_name), "is_active", "neighborhood_id")
    nb = neighborhood_lookup(neighborhoods).select("neighborhood_id", "neighborhood_name", "city")
    return (df.join(lst, "property_id", "left")
            .join(nb, "neighborhood_id", "left"))


def hot_property_details(hot: DataFrame, listings: DataFrame,
                         neighborhoods: DataFrame) -> DataFrame:
    return with_listing_context(hot, listings, neighborhoods).select(
        "window_start", "window_end", "property_id", "interaction_count", "price", "is_active",
        "neighborhood_id", "neighborhood_name", "city")


def price_alert_enrichment(alerts: DataFrame, listings: DataFrame,
                           neighborhoods: DataFrame) -> DataFrame:
    return with_listing_context(alerts, listings, neighborhoods, "listing_price").select(
        "property_id", "change_percentage", "change_reason", "alert_level", "timestamp",
        "listing_price", "is_active", "neighborhood_id", "neighborhood_name", "city")


def population(listings: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Listings active at ``as_of``: ``is_active`` true and listed at or before it."""
    return listings.where(F.col("is_active") & (F.col("listing_date") <= ts_literal(as_of)))


def days_between(start: Column, as_of: str | dt.datetime) -> Column:
    """Calendar days from the date of ``start`` to the date of ``as_of``."""
    return F.datediff(F.to_date(ts_literal(as_of)), F.to_date(start))


def stale_active_listings(listings: DataFrame, interactions: DataFrame,
                          as_of: str | dt.datetime, days: int = 30) -> DataFrame:
    """Active listings with no interaction of any type in ``(as_of - days, as_of]``."""
    t = ts_literal(as_of)
    # Distinct ids first: a property with a large share of the traffic collapses map-side
    # instead of landing whole in one partition of the anti-join.
    recent = (interactions
              .where((F.col("interaction_date") > t - F.expr(f"INTERVAL {days} DAYS"))
                     & (F.col("interaction_date") <= t))
              .select("property_id").distinct())
    return (population(listings, as_of).join(recent, "property_id", "left_anti")
            .select("property_id", "neighborhood_id", "price", "listing_date",
                    days_between(F.col("listing_date"), as_of).alias("days_on_market")))


def reprice_listings(adjustments: DataFrame, listings: DataFrame) -> DataFrame:
    """Price-change events from requested percentages, priced from the stored listing price.

    ``new = old * (1 + pct / 100)`` and ``new - old`` are computed in exact decimals and each
    rounded half-up to cents. The percentage is taken as the decimal it prints as; changes do
    not chain.
    """
    lst = listing_per_property(listings, "price").select("property_id", F.col("price").alias("old_price"))
    old = F.col("old_price")

    def cents(price) -> Column:
        """A price computed from the percentage. A double with more than ten digits before the point has
        at most seven after it, so one of the two types holds it exactly."""
        wide = [price(old * F.col("change_percentage").try_cast(kind) / F.lit(100).cast("decimal(3,0)"))
                for kind in ("decimal(25,15)", "decimal(25,7)")]
        return F.coalesce(*[round_decimal(p, 12, 2) for p in wide])

    requests = adjustments.where(F.col("property_id").isNotNull()).select(
        "property_id", "change_percentage", "change_reason", "timestamp")
    return (requests.join(lst, "property_id", "inner")
            .select("property_id", "old_price",
                    cents(lambda change: old + change).alias("new_price"),
                    cents(lambda change: change).alias("change_amount"),
                    F.col("change_percentage").cast("double").alias("change_percentage"),
                    "change_reason", "timestamp"))


def latest_message_per_property(decoded: DataFrame) -> DataFrame:
    """The last message of each property by (timestamp, partition, offset), NULL times first."""
    return one_per_key(decoded.where(F.col("property_id").isNotNull()), "property_id",
                       F.struct("timestamp", "partition", "offset"), last=True)


def listing_reconciliation(decoded: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each property's latest listing message with the stored listing."""
    msg = latest_message_per_property(decoded).select(
        "property_id", F.col("price").alias("message_price"), F.lit(True).alias("_in_msg"))
    stored = listing_per_property(listings, "price").select(
        "property_id", F.col("price").alias("stored_price"), F.lit(True).alias("_in_table"))
    joined = msg.join(stored, "property_id", "full_outer")
    rounded = half_up_decimal(F.col("message_price"), 12, 2)
    status = (F.when(F.col("_in_table").isNull(), F.lit("missing_in_table"))
              .when(F.col("_in_msg").isNull(), F.lit("no_message"))
              .when(~rounded.eqNullSafe(F.col("stored_price")), F.lit("price_mismatch"))
              .otherwise(F.lit("match")))
    return joined.select("property_id", status.alias("status"), "message_price", "stored_price")
