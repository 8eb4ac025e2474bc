"""Jobs over the stored listing, fact and dimension tables: views and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import summaries as sm
from ..operators import views as vw
from ..session import prepare
from ..sources import tables as tb
from . import events

DEFAULT_AS_OF = dt.datetime(2026, 3, 25, 12, 0, 0)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder`` in a UTC session."""
    prepare(spark)
    return tb.read_table(spark, folder, name)


def active_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Active listings with neighborhood and property-type names."""
    return vw.active_listings(table(spark, folder, tb.LISTINGS),
                              table(spark, folder, tb.NEIGHBORHOODS),
                              table(spark, folder, tb.PROPERTY_TYPES))


def recent_price_changes(spark: SparkSession, folder: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Price changes of the last thirty days with amount, percentage and neighborhood."""
    return vw.recent_price_changes(table(spark, folder, tb.PRICE_CHANGES),
                                   table(spark, folder, tb.LISTINGS),
                                   table(spark, folder, tb.NEIGHBORHOODS), as_of)


def type_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Active listings per neighborhood and property type: count and mean prices."""
    return vw.type_market_summary(active_listings(spark, folder))


def hot_property_details(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-property windows with the listing's price, activity flag and neighborhood."""
    return vw.hot_property_details(events.hot_properties(spark, folder),
                                   table(spark, folder, tb.LISTINGS),
                                   table(spark, folder, tb.NEIGHBORHOODS))


def price_alert_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Price alerts with the stored listing's price, activity and neighborhood."""
    return vw.price_alert_enrichment(events.price_alerts(spark, folder),
                                     table(spark, folder, tb.LISTINGS),
                                     table(spark, folder, tb.NEIGHBORHOODS))


def stale_active_listings(spark: SparkSession, folder: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active listings nobody interacted with in the thirty days before ``as_of``."""
    return vw.stale_active_listings(table(spark, folder, tb.LISTINGS),
                                    table(spark, folder, tb.INTERACTIONS), as_of)


def reprice_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Requested percentage changes turned into price-change events from stored prices."""
    return vw.reprice_listings(events.decoded_price_changes(spark, folder),
                               table(spark, folder, tb.LISTINGS))


def listing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Latest listing message per property against the stored listing."""
    return vw.listing_reconciliation(events.decoded_listings(spark, folder),
                                     table(spark, folder, tb.LISTINGS))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: interactions, views, distinct properties and sessions, first and last activity."""
    return sm.user_activity_summary(table(spark, folder, tb.INTERACTIONS))


def interaction_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per property: counts of each interaction type and of distinct users."""
    return sm.interaction_funnel(table(spark, folder, tb.INTERACTIONS))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per browsing session: interactions, distinct properties and users, time span."""
    return sm.session_summary(table(spark, folder, tb.INTERACTIONS))


def price_change_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per change reason: changes, increases, decreases and mean percentage change."""
    return sm.price_change_reason_summary(table(spark, folder, tb.PRICE_CHANGES))


def interaction_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Daily interactions and views per device type and source."""
    return sm.interaction_channel_mix(table(spark, folder, tb.INTERACTIONS))


def price_change_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Changes whose old price breaks from the previous change's new price."""
    return sm.price_change_continuity(table(spark, folder, tb.PRICE_CHANGES))
