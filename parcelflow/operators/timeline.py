"""Look up what had happened by a given time, with a different time for each row.

A join of every row with all earlier events of its key grows with the square of a busy key. Here events and
questions are put on one time line per key, cut into hours. Each hour is worked off by itself; what came
before it is summed up from one row per hour. A busy key is thereby spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from .summaries import normalized
from .views import ts_literal


def _until(questions: DataFrame, events: DataFrame, key: str, time: str, value: str, reduce, join,
           block: Column | None = None) -> DataFrame:
    """``questions`` with ``value``, reduced over the events of their key at or before their ``time``."""
    kind = events.schema[value].dataType
    line = (events.select(key, time, value, F.lit(None).cast(questions.schema).alias("_asked"))
            .unionByName(questions.select(key, time, F.lit(None).cast(kind).alias(value), F.struct(*questions.columns).alias("_asked")))
            .withColumn("_hour", F.date_trunc("hour", time) if block is None else block))
    within = Window.partitionBy(key, "_hour").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (line.groupBy(key, "_hour").agg(reduce(value).alias("_own"))
             .select(key, "_hour", reduce("_own").over(earlier).alias("_before")))
    return (line.withColumn("_within", reduce(value).over(within)).where("_asked is not null").join(hours, [key, "_hour"])
            .select("_asked.*", join(F.col("_before"), F.col("_within")).alias(value)))


def count_until(questions: DataFrame, events: DataFrame, key: str, time: str, value: str = "n") -> DataFrame:
    """``questions`` with the number of events of their key at or before their time. Events at the same
    instant are counted together before they are ordered."""
    counted = events.groupBy(key, time).agg(F.count(F.lit(1)).alias(value))
    return _until(questions, counted, key, time, value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def latest_until(questions: DataFrame, events: DataFrame, key: str, time: str, order: str, value: str,
                 block: Column | None = None) -> DataFrame:
    """``questions`` with ``value`` of the last event of their key at or before their time, by ``time`` and
    ``order``; null if there is none. Times that aren't timestamps need the ``block`` of time that each is in."""
    last = events.select(key, time, F.struct(time, order, value).alias("_last"))
    found = _until(questions, last, key, time, "_last", F.max, F.greatest, block)
    return found.withColumn(value, F.col("_last")[value]).drop("_last")


def price_change_response(changes: DataFrame, interactions: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Views of a property in the ``days`` before and after each of its price changes: in ``(t - days, t]`` and
    ``(t, t + days]``. Changes whose second window isn't over at ``as_of`` are left out."""
    t, span = F.col("change_date"), F.expr(f"INTERVAL {days} DAYS")
    views = (interactions.where((normalized("interaction_type") == "view") & F.col("interaction_date").isNotNull())
             .select("property_id", F.col("interaction_date").alias("at")))
    pct = F.try_divide((F.col("new_price") - F.col("old_price")).cast("double"), F.col("old_price").cast("double")) * 100
    asked = (changes.where(t.isNotNull() & (t + span <= ts_literal(as_of)))
             .select("id", "property_id", "change_date", pct.alias("price_change_pct"),
                     F.posexplode(F.array(t - span, t, t + span)).alias("edge", "at")))
    counted = count_until(asked, views, "property_id", "at")
    start, middle, end = (F.max(F.when(F.col("edge") == i, F.col("n"))) for i in range(3))
    return (counted.groupBy("id", "property_id", "change_date", "price_change_pct")
            .agg((middle - start).alias("views_before"), (end - middle).alias("views_after")))


def favorite_price_alerts(interactions: DataFrame, changes: DataFrame, priced: DataFrame, as_of: dt.datetime,
                          threshold: int = 10) -> DataFrame:
    """Favorites whose price moved by more than ``threshold`` percent since the user last marked them.

    ``priced`` holds ``property_id``, ``price`` (of the listing) and ``current`` (at ``as_of``) of the properties
    that count. The price at the time of marking is that of the last change until then, or the listing's.
    """
    at = F.col("interaction_date")
    saved = (interactions.where((normalized("interaction_type") == "favorite") & F.col("user_id").isNotNull() & (at <= ts_literal(as_of)))
             .groupBy("user_id", "property_id").agg(F.max(at).alias("change_date")))
    valid = changes.where("new_price is not null and change_date is not null")
    found = (latest_until(saved, valid, "property_id", "change_date", "id", "new_price")
             .join(priced.select("property_id", "price", F.col("current").cast("decimal(12,2)").alias("current_price")), "property_id")
             .withColumn("saved_price", F.coalesce("new_price", "price").cast("decimal(12,2)")))
    moved, base = F.col("current_price") - F.col("saved_price"), F.col("saved_price")
    # The exact percentage decides; as a double it could fall on the other side of a bound.
    beyond = lambda percent: F.abs(moved) * 100 > F.abs(base) * percent
    level = F.when(beyond(20), "HIGH").when(beyond(15), "MEDIUM").otherwise("LOW")
    return (found.where((base != 0) & beyond(threshold))
            .select("user_id", "property_id", F.col("change_date").alias("saved_at"), "saved_price", "current_price",
                    (moved.cast("double") * 100 / base.cast("double")).alias("change_percentage"), level.alias("alert_level")))
