"""Keyed tumbling-window statistics and price alerts.

Windows are tumbling, aligned to the epoch and half-open; a window appears only when it has
rows. Each aggregate is a plain ``groupBy(window, key).agg(...)``: Spark computes partial
aggregates before the shuffle, so a hot key (one property with a tenth of all traffic) is
collapsed map-side and never lands whole on one task. The same functions run on batch
tables and on watermarked streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .decode import ARRIVAL


def event_time(df: DataFrame, time_col: str = "timestamp", fallback: str = ARRIVAL) -> Column:
    """The event time of a decoded row, or its arrival time when the event time is NULL."""
    return F.coalesce(F.col(time_col), F.col(fallback))


def assign_fixed_windows(df: DataFrame, time: Column, size: str = "30 seconds") -> DataFrame:
    """Tag each row with the tumbling window holding ``time`` (``window_start``,
    ``window_end``) without aggregating; a pure projection, so it streams without state."""
    w = F.window(time, size)
    return df.select("*", w.start.alias("window_start"), w.end.alias("window_end"))


def _windowed(df: DataFrame, time: Column, size: str, key: str,
              aggs: dict[str, Column]) -> DataFrame:
    w = F.window(time, size)
    return (df.groupBy(w.alias("w"), F.col(key))
            .agg(*[c.alias(n) for n, c in aggs.items()])
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    key, *aggs))


def neighborhood_stats(listings: DataFrame, time: Column, size: str = "5 minutes") -> DataFrame:
    """Per window and neighborhood: listing count, mean/min/max price and mean area."""
    return _windowed(
        listings, time, size, "neighborhood_id", {
            "count": F.count(F.lit(1)),
            "avg_price": F.avg("price"),
            "min_price": F.min("price"),
            "max_price": F.max("price"),
            "avg_square_feet": F.avg(F.col("square_feet").cast("double")),
        })


def interaction_counts(interactions: DataFrame, time: Column,
                       size: str = "10 minutes") -> DataFrame:
    """Per window and property: the number of interactions of every type (not distinct)."""
    return _windowed(interactions, time, size, "property_id",
                     {"interaction_count": F.count(F.lit(1))})


def hot_properties(counts: DataFrame, threshold: int = 5) -> DataFrame:
    """Windows in which a property has strictly more than ``threshold`` interactions."""
    return counts.where(F.col("interaction_count") > threshold)


def trend_direction(avg_score: Column, band: float = 0.3) -> Column:
    return (F.when(avg_score > band, F.lit("POSITIVE"))
            .when(avg_score < -band, F.lit("NEGATIVE"))
            .otherwise(F.lit("NEUTRAL")))


def market_trends(events: DataFrame, time: Column, size: str = "1 hour",
                  band: float = 0.3) -> DataFrame:
    """Per window and neighborhood: mean impact score, event count and trend label,
    stamped with the window end."""
    stats = _windowed(events, time, size, "neighborhood_id",
                      {"avg_impact_score": F.avg("impact_score"),
                       "event_count": F.count(F.lit(1))})
    return stats.select(
        "window_start", "window_end", "neighborhood_id", "avg_impact_score", "event_count",
        trend_direction(F.col("avg_impact_score"), band).alias("trend_direction"),
        F.col("window_end").alias("timestamp"))


def significant_price_changes(changes: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Changes whose supplied percentage is strictly beyond ``threshold`` in either direction.
    The percentage is trusted as sent; NaN is never significant."""
    pct = F.col("change_percentage")
    return changes.where(~F.isnan(pct) & (F.abs(pct) > threshold))


def alert_level(pct: Column, high: float = 20.0, medium: float = 15.0) -> Column:
    a = F.abs(pct)
    return (F.when(a > high, F.lit("HIGH")).when(a > medium, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def price_alerts(significant: DataFrame, high: float = 20.0, medium: float = 15.0) -> DataFrame:
    """Grade significant changes: HIGH above ``high`` percent, MEDIUM above ``medium``, else LOW."""
    return significant.select(
        "property_id", "change_percentage", "change_reason",
        alert_level(F.col("change_percentage"), high, medium).alias("alert_level"),
        "timestamp")
