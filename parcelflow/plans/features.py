"""Feature-table jobs for one instant or for every midnight of a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import estimates, features as ft, forecasts, history, nearby, timeline
from ..operators.summaries import normalized
from ..session import prepare, run_dir, shared_dir
from ..sources import sinks
from ..sources import tables as tb

DEFAULT_AS_OF = dt.datetime(2026, 3, 25, 12, 0, 0)
FORECAST_FROM = dt.datetime(2026, 3, 24)
DEFAULT_FIRST_DAY = dt.date(2026, 3, 2)
DEFAULT_LAST_DAY = dt.date(2026, 3, 31)


def feature_set(spark: SparkSession, folder: str, cutoffs) -> ft.FeatureSet:
    """The feature pieces for the given instants over the stored tables of ``folder``."""
    prepare(spark)
    tables = [tb.read_table(spark, folder, name)
              for name in (tb.LISTINGS, tb.PRICE_CHANGES, tb.INTERACTIONS, tb.NEIGHBORHOODS)]
    return ft.FeatureSet(*tables, cutoffs)


def _at(df: DataFrame) -> DataFrame:
    return df.drop("as_of")


def price_features(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current price, price per square foot and 7- and 30-day price change per active listing."""
    return _at(feature_set(spark, folder, [as_of]).prices())


def price_volatility(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sample standard deviation of each active listing's percentage changes over 30 days."""
    return _at(feature_set(spark, folder, [as_of]).volatility())


def market_position(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Price relative to the neighborhood mean and percentiles within neighborhood and city."""
    return _at(ft.market_position_columns(feature_set(spark, folder, [as_of]).position()))


def engagement_features(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recent views and all favorites and contact requests per active listing."""
    return _at(feature_set(spark, folder, [as_of]).engagement())


def listing_age_features(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days on market and a recency score halving every thirty days."""
    return _at(feature_set(spark, folder, [as_of]).age())


def neighborhood_market_metrics(spark: SparkSession, folder: str,
                                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Mean and median current price, mean price per square foot, active and new listings."""
    return _at(feature_set(spark, folder, [as_of]).market())


def neighborhood_activity(spark: SparkSession, folder: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Seven-day views and mean days on market per neighborhood."""
    return _at(feature_set(spark, folder, [as_of]).activity().drop("_views", "_n"))


def neighborhood_trends(spark: SparkSession, folder: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Seven- and thirty-day percentage change of each neighborhood's summed prices."""
    return _at(feature_set(spark, folder, [as_of]).trends().drop("_pct_30"))


def neighborhood_context(spark: SparkSession, folder: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each listing's neighborhood activity relative to the busiest, and its price trend."""
    return _at(feature_set(spark, folder, [as_of]).context().drop("_trend"))


def composite_scores(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Demand and investment scores per active listing."""
    return _at(feature_set(spark, folder, [as_of]).scores())


def neighborhood_features(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          target: str | None = None) -> DataFrame:
    """The neighborhood feature table at ``as_of``, stored as a new version that replaces
    the previous one."""
    table = _at(feature_set(spark, folder, [as_of]).neighborhood_features())
    base = target or run_dir(spark, "neighborhood-features")
    sinks.commit_version(table, base)
    return sinks.read_current(spark, base)


def property_features(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      target: str | None = None) -> DataFrame:
    """The property feature table at ``as_of``, stored as a new version that replaces the
    previous one."""
    table = _at(feature_set(spark, folder, [as_of]).property_features())
    base = target or run_dir(spark, "property-features")
    sinks.commit_version(table, base)
    return sinks.read_current(spark, base)


def midnights(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnight of every date from ``first`` to ``last``, inclusive."""
    days = (last - first).days
    return [dt.datetime.combine(first + dt.timedelta(days=i), dt.time()) for i in range(days + 1)]


def property_features_daily(spark: SparkSession, folder: str,
                            first: dt.date = DEFAULT_FIRST_DAY, last: dt.date = DEFAULT_LAST_DAY,
                            target: str | None = None) -> DataFrame:
    """Property features as of every midnight from ``first`` to ``last``, kept by date;
    rerunning a date range replaces only those dates, also where nothing is left of them."""
    table = (feature_set(spark, folder, midnights(first, last)).property_features()
             .withColumn("feature_date", F.to_date("as_of")).drop("as_of"))
    path = target or run_dir(spark, "property-features-daily")
    sinks.replace_dates(table, path, "feature_date", [t.date() for t in midnights(first, last)])
    return (sinks.read_dates(spark, path, "feature_date", table.schema).where(F.col("feature_date").between(F.lit(first), F.lit(last)))
            .select(*ft.PROPERTY_FEATURE_COLUMNS))


def neighborhood_median_price_approx(spark: SparkSession, folder: str,
                                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median current price per neighborhood, within a stated rank error."""
    return _at(ft.approx_median_price(feature_set(spark, folder, [as_of]).priced))


def market_position_approx(spark: SparkSession, folder: str,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Neighborhood and city price percentiles per listing, within one percentage point."""
    return _at(ft.approx_percentiles(feature_set(spark, folder, [as_of]).position()))


def comparable_listings(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The nearest active listings of the same type for each active listing, with their prices."""
    found = feature_set(spark, folder, [as_of])
    return nearby.comparable_listings(found.pop, found.prices(), k)


def price_change_response(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Views of a property in the week before and after each of its price changes."""
    found = feature_set(spark, folder, [as_of])
    return timeline.price_change_response(found.changes, found.interactions, as_of)


def favorite_price_alerts(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Favorites whose price moved by more than ten percent since their user marked them."""
    found = feature_set(spark, folder, [as_of])
    return timeline.favorite_price_alerts(found.interactions, found.changes, found.priced, as_of)


def _allow_checkpoints(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def listing_view_forecast(spark: SparkSession, folder: str, as_of: dt.datetime = FORECAST_FROM) -> DataFrame:
    """How often each active listing will probably be viewed in the week after ``as_of``."""
    _allow_checkpoints(spark)
    found = feature_set(spark, folder, [as_of])
    return forecasts.view_forecast(found.pop, found.interactions.where(normalized("interaction_type") == "view"), as_of)


def listing_price_estimates(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What each active listing should cost, learned from the prices of the others."""
    _allow_checkpoints(spark)
    return estimates.price_estimates(feature_set(spark, folder, [as_of]).priced)


def snapshot_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Active listings per neighborhood in each export of the listing table, and their weekly change."""
    prepare(spark)
    return history.snapshot_inventory(tb.read_table(spark, folder, tb.LISTING_SNAPSHOTS), tb.read_table(spark, folder, tb.NEIGHBORHOODS))
