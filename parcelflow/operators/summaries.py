"""Summaries of the interaction and price-change fact tables.

All of them are single ``groupBy`` aggregates; distinct counts are exact. Interaction types and
change reasons are compared after trimming and lower-casing, so ``' View'`` counts as a view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .sequences import previous_row


def normalized(c: str) -> Column:
    return F.lower(F.btrim(F.col(c), F.lit(" \t\n\x0b\f\r")))


def _count_type(kind: str) -> Column:
    return F.count_if(normalized("interaction_type") == kind)


def user_activity_summary(interactions: DataFrame) -> DataFrame:
    """Per user: interactions, views, distinct properties and sessions, first and last activity."""
    return (interactions.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("interactions"),
                 _count_type("view").alias("views"),
                 F.count_distinct("property_id").alias("properties"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.min("interaction_date").alias("first_at"),
                 F.max("interaction_date").alias("last_at")))


FUNNEL_TYPES = {"views": "view", "favorites": "favorite", "contacts": "contact",
                "tours": "schedule_tour", "shares": "share"}


def interaction_funnel(interactions: DataFrame) -> DataFrame:
    """Per property: counts of each interaction type, other types, total and distinct users."""
    known = normalized("interaction_type").isin(*FUNNEL_TYPES.values())
    return (interactions.groupBy("property_id")
            .agg(*[_count_type(t).alias(n) for n, t in FUNNEL_TYPES.items()],
                 F.count_if(~F.coalesce(known, F.lit(False))).alias("other"),
                 F.count(F.lit(1)).alias("total"),
                 F.count_distinct("user_id").alias("unique_users")))


def session_summary(interactions: DataFrame) -> DataFrame:
    """Per session: interactions, distinct properties and users, first/last time and duration."""
    agg = (interactions.where(F.col("session_id").isNotNull())
           .groupBy("session_id")
           .agg(F.count(F.lit(1)).alias("interactions"),
                F.count_distinct("property_id").alias("properties"),
                F.count_distinct("user_id").alias("users"),
                F.min("interaction_date").alias("first_at"),
                F.max("interaction_date").alias("last_at")))
    return agg.withColumn(
        "duration_seconds", F.timestamp_diff("SECOND", F.col("first_at"), F.col("last_at")))


def percent_change(old: Column, new: Column) -> Column:
    """``(new - old) / old * 100`` as a double; NULL when a price is NULL or ``old`` is 0."""
    return F.try_divide((new - old).cast("double"), old.cast("double")) * 100


def price_change_reason_summary(changes: DataFrame) -> DataFrame:
    """Per normalized change reason: changes, increases, decreases and mean percentage."""
    new, old = F.col("new_price"), F.col("old_price")
    return (changes.groupBy(F.coalesce(normalized("change_reason"), F.lit("unknown")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_if(new > old).alias("increases"),
                 F.count_if(new < old).alias("decreases"),
                 F.avg(percent_change(old, new)).alias("avg_change_pct")))


def interaction_channel_mix(interactions: DataFrame) -> DataFrame:
    """Daily interactions and views per device type and source."""
    return (interactions.where(F.col("interaction_date").isNotNull())
            .groupBy(F.to_date("interaction_date").alias("day"), "device_type", "source")
            .agg(F.count(F.lit(1)).alias("interactions"), _count_type("view").alias("views")))


def price_change_continuity(changes: DataFrame, bucket: str = "day") -> DataFrame:
    """Changes whose old price differs (null-safely) from the new price of the property's
    previous change by (change_date, id)."""
    dated = changes.where(F.col("change_date").isNotNull()).select(
        "id", "property_id", "change_date", "old_price", "new_price")
    seq = previous_row(dated, "property_id", ["change_date", "id"],
                       F.date_trunc(bucket, "change_date"), ["id", "new_price"])
    return (seq.where(F.col("has_prev") & ~F.col("old_price").eqNullSafe(F.col("prev_new_price")))
            .select("id", "property_id", "change_date", "old_price",
                    F.col("prev_id").alias("previous_id"),
                    F.col("prev_new_price").alias("previous_new_price")))
