"""Labelled one-line text records for the console feed.

Each analytic result becomes ``LABEL> text``. Money and scores print with exactly two
decimals, rounded half-up from the exact double; integers print plainly; NULL prints ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.numbers import fixed_text
from ..functions.text import or_null

NEW_LISTING = "NEW_LISTING"
PRICE_ALERT = "PRICE_ALERT"
HOT_PROPERTY = "HOT_PROPERTY"
NEIGHBORHOOD_STATS = "NEIGHBORHOOD_STATS"
MARKET_TREND = "MARKET_TREND"


def _money(c: str) -> Column:
    return or_null(fixed_text(F.col(c), 2))


def listing_text() -> Column:
    return F.concat(
        F.lit("PropertyListing{id='"), or_null(F.col("property_id")),
        F.lit("', neighborhood='"), or_null(F.col("neighborhood_id")),
        F.lit("', price="), _money("price"),
        F.lit(", bedrooms="), or_null(F.col("bedrooms")),
        F.lit(", sqft="), or_null(F.col("square_feet")), F.lit("}"))


def alert_text() -> Column:
    return F.concat(
        F.lit("PriceAlert{property='"), or_null(F.col("property_id")),
        F.lit("', change="), _money("change_percentage"),
        F.lit("%, level='"), or_null(F.col("alert_level")),
        F.lit("', reason='"), or_null(F.col("change_reason")), F.lit("'}"))


def hot_property_text() -> Column:
    return F.concat(F.lit("("), or_null(F.col("property_id")), F.lit(","),
                    or_null(F.col("interaction_count")), F.lit(")"))


def stats_text() -> Column:
    return F.concat(
        F.lit("PropertyStats{neighborhood='"), or_null(F.col("neighborhood_id")),
        F.lit("', count="), or_null(F.col("count")),
        F.lit(", avgPrice="), _money("avg_price"),
        F.lit(", priceRange=["), _money("min_price"), F.lit("-"), _money("max_price"),
        F.lit("]}"))


def trend_text() -> Column:
    return F.concat(
        F.lit("MarketTrend{neighborhood='"), or_null(F.col("neighborhood_id")),
        F.lit("', trend='"), or_null(F.col("trend_direction")),
        F.lit("', impact="), _money("avg_impact_score"),
        F.lit(", events="), or_null(F.col("event_count")), F.lit("}"))


_TEXTS = {
    NEW_LISTING: listing_text,
    PRICE_ALERT: alert_text,
    HOT_PROPERTY: hot_property_text,
    NEIGHBORHOOD_STATS: stats_text,
    MARKET_TREND: trend_text,
}


def report_lines(df: DataFrame, label: str) -> DataFrame:
    """One ``(label, line)`` row per input row of the given result kind."""
    text = _TEXTS[label]()
    return df.select(F.lit(label).alias("label"),
                     F.concat(F.lit(label + "> "), text).alias("line"))
