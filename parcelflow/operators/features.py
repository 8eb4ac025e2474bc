"""Point-in-time feature tables for listings and neighborhoods.

Every feature is computed for a list of cut-off instants ``T`` at once (one instant for a
snapshot, every midnight of a range for a daily backfill); a feature row for ``T`` depends only
on rows at or before ``T``. Output rows carry their instant in ``as_of``.

Scale notes. Fact tables are never joined row-by-row to the cut-offs. Each fact row is first
assigned to a boundary bucket: the first boundary at or after its time, where the boundaries
are the cut-offs and the window starts they need (``T - 24h``, ``T - 7d``, ``T - 30d``). Facts are
reduced to one row per (property, bucket) with map-side partial aggregation, and only those
reduced rows are spread over the cut-offs they count towards. Ranks and medians inside a
neighborhood or city go through ``ranking`` so no group is sorted in one task. Tables with a row
per listing and cut-off are joined by shuffles: Spark judges repeated rows by the size of what they
were made from, and would broadcast them.

Money and ratios are computed in exact decimals and rounded half-up at the end; a value that
does not fit its declared type becomes NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.numbers import half_up_decimal, round_decimal
from ..session import stored
from .joins import small_side
from .ranking import medians, value_counts
from .summaries import normalized, percent_change
from .views import ts_literal

Instants = Sequence[dt.datetime]
DAY = dt.timedelta(days=1)


def _instants(values) -> Column:
    return F.array(*[ts_literal(t) for t in sorted(set(values))])


def _days(n: int) -> Column:
    return F.expr(f"INTERVAL {n} DAYS")


def _spread(df: DataFrame, time_col: str, cutoffs: Instants, window_days: int | None = None) -> DataFrame:
    """Repeat each row once per cut-off ``T`` with ``time_col <= T`` (and, with a window,
    ``time_col > T - window``), as column ``as_of``."""
    x = F.col(time_col)

    def keep(T: Column) -> Column:
        inside = x <= T
        return inside if window_days is None else inside & (x > T - _days(window_days))

    return df.select("*", F.explode(F.filter(_instants(cutoffs), keep)).alias("as_of"))


def _bucket(time: Column, boundaries: Sequence[dt.datetime]) -> Column:
    """The first boundary at or after ``time`` (NULL when after the last one).

    A CASE chain over the sorted boundaries, so the per-row work on fact tables stays inside
    generated code.
    """
    bounds = sorted(set(boundaries))
    out = F.when(time <= ts_literal(bounds[0]), ts_literal(bounds[0]))
    for b in bounds[1:]:
        out = out.when(time <= ts_literal(b), ts_literal(b))
    return out


def population(listings: DataFrame, cutoffs: Instants) -> DataFrame:
    """Active listings listed at or before each cut-off: one row per (T, listing)."""
    last = ts_literal(max(cutoffs))
    active = listings.where(F.col("is_active") & (F.col("listing_date") <= last))
    return _spread(active, "listing_date", cutoffs)


def price_points(changes: DataFrame, cutoffs: Instants, lags: Sequence[int] = (7, 30)) -> DataFrame:
    """Per property and cut-off: the new price of the last change at or before T and at
    T - lag days (``p_0``, ``p_<lag>``), by (change_date, id); NULL when there is none."""
    bounds = sorted({t - dt.timedelta(days=d) for t in cutoffs for d in (0, *lags)})
    x = F.col("change_date")
    valid = changes.where(F.col("property_id").isNotNull() & F.col("new_price").isNotNull()
                          & x.isNotNull() & (x <= ts_literal(max(bounds))))
    last = (valid.select("property_id", _bucket(x, bounds).alias("b"), "new_price", "change_date", "id")
            .groupBy("property_id", "b")
            .agg(F.max_by("new_price", F.struct("change_date", "id")).alias("p")))
    spread = _spread(last, "b", cutoffs)
    T = F.col("as_of")
    return (spread.groupBy("property_id", "as_of")
            .agg(F.max_by("p", "b").alias("p_0"),
                 *[F.max_by("p", F.when(F.col("b") <= T - _days(d), F.col("b"))).alias(f"p_{d}")
                   for d in lags]))


def priced_population(listings: DataFrame, changes: DataFrame, cutoffs: Instants) -> DataFrame:
    """The population with ``current`` = price_at(T) and ``at_7``/``at_30`` = price_at(T - d),
    falling back to the listing price, all unrounded decimals."""
    pts = price_points(changes, cutoffs)
    pop = population(listings, cutoffs)
    price = F.col("price")
    return (pop.hint("merge").join(pts, ["property_id", "as_of"], "left")
            .withColumn("current", F.coalesce(F.col("p_0"), price))
            .withColumn("at_7", F.coalesce(F.col("p_7"), price))
            .withColumn("at_30", F.coalesce(F.col("p_30"), price))
            .drop("p_0", "p_7", "p_30"))


def _price_columns() -> list[Column]:
    cur = F.col("current")
    per_sqft = F.when(F.col("square_feet") > 0, cur / F.col("square_feet").cast("decimal(10,0)"))
    return [round_decimal(cur, 12, 2).alias("current_price"),
            round_decimal(per_sqft, 8, 2).alias("price_per_sqft"),
            round_decimal(cur - F.col("at_7"), 12, 2).alias("price_change_7d"),
            round_decimal(cur - F.col("at_30"), 12, 2).alias("price_change_30d")]


def price_features(priced: DataFrame) -> DataFrame:
    return priced.select("as_of", "property_id", *_price_columns())


def with_volatility(rows: DataFrame, changes: DataFrame, cutoffs: Instants, days: int = 30) -> DataFrame:
    """``rows`` of listings and cut-offs with the sample standard deviation of percentage changes in
    ``(T - days, T]`` (NULL below two)."""
    x = F.col("change_date")
    old, new = F.col("old_price"), F.col("new_price")
    valid = changes.where(F.col("property_id").isNotNull() & new.isNotNull() & old.isNotNull()
                          & (old != 0) & x.isNotNull() & (x <= ts_literal(max(cutoffs)))
                          & (x > ts_literal(min(cutoffs) - dt.timedelta(days=days))))
    pct = valid.select("property_id", "change_date", percent_change(old, new).alias("pct"))
    sd = (_spread(pct, "change_date", cutoffs, days)
          .groupBy("property_id", "as_of").agg(F.stddev_samp("pct").alias("sd")))
    return (rows.hint("merge").join(sd, ["property_id", "as_of"], "left")
            .select(*rows.columns, half_up_decimal(F.col("sd"), 8, 4).alias("price_volatility_30d")))


ENGAGEMENT_COLUMNS = ["views_last_24h", "views_last_7d", "views_last_30d", "favorites_count",
                      "contact_requests_count"]


def with_engagement(rows: DataFrame, interactions: DataFrame, cutoffs: Instants) -> DataFrame:
    """``rows`` of listings and cut-offs with views in the last 24 hours, 7 and 30 days, and all
    favorites and contacts up to T."""
    bounds = sorted({t - d for t in cutoffs for d in (dt.timedelta(0), DAY, 7 * DAY, 30 * DAY)})
    x = F.col("interaction_date")
    kind = normalized("interaction_type")
    per_bucket = (interactions
                  .where(F.col("property_id").isNotNull() & x.isNotNull()
                         & (x <= ts_literal(max(cutoffs))))
                  .select("property_id", _bucket(x, bounds).alias("b"), kind.alias("kind"))
                  .groupBy("property_id", "b")
                  .agg(F.count_if(F.col("kind") == "view").alias("v"),
                       F.count_if(F.col("kind") == "favorite").alias("f"),
                       F.count_if(F.col("kind") == "contact").alias("c")))
    T = F.col("as_of")
    b = F.col("b")
    counts = (_spread(per_bucket, "b", cutoffs)
              .groupBy("property_id", "as_of")
              .agg(F.sum(F.when(b > T - F.expr("INTERVAL 24 HOURS"), F.col("v"))).alias("views_last_24h"),
                   F.sum(F.when(b > T - _days(7), F.col("v"))).alias("views_last_7d"),
                   F.sum(F.when(b > T - _days(30), F.col("v"))).alias("views_last_30d"),
                   F.sum("f").alias("favorites_count"),
                   F.sum("c").alias("contact_requests_count")))
    return (rows.hint("merge").join(counts, ["property_id", "as_of"], "left")
            .select(*rows.columns,
                    *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ENGAGEMENT_COLUMNS]))


def engagement(interactions: DataFrame, pop: DataFrame, cutoffs: Instants) -> DataFrame:
    """The engagement columns of each listing and cut-off alone."""
    return with_engagement(pop.select("as_of", "property_id"), interactions, cutoffs)


def _age_columns() -> list[Column]:
    days = F.datediff(F.to_date("as_of"), F.to_date("listing_date"))
    score = F.lit(100.0) * F.pow(F.lit(0.5), days / F.lit(30.0))
    return [days.alias("days_on_market"), half_up_decimal(score, 5, 2).alias("listing_recency_score")]


def listing_age(pop: DataFrame) -> DataFrame:
    return pop.select("as_of", "property_id", *_age_columns())


def _percentile(lower: Column, n: Column) -> Column:
    """100 * lower / (n - 1) as an exact decimal; 0 for a group of one."""
    return F.when(n == 1, F.lit(0).cast("decimal(38,15)")).otherwise(
        (lower.cast("decimal(20,0)") * 100) / (n - 1).cast("decimal(20,0)"))


def market_position(priced: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """``priced`` with the price relative to the neighborhood mean and percentile ranks within
    neighborhood and city, unrounded (``ratio``, ``pct_nb``, ``pct_city``)."""
    nb = small_side(neighborhoods.select(F.col("id").alias("neighborhood_id"), "state", "city"))
    df = priced.join(nb, "neighborhood_id", "left")
    in_nb = df.where(F.col("neighborhood_id").isNotNull())
    sums = in_nb.groupBy("as_of", "neighborhood_id").agg(F.sum("current").alias("_s"),
                                                          F.count(F.lit(1)).alias("_k"))
    by_nb = value_counts(in_nb, ["as_of", "neighborhood_id"], "current").select(
        "as_of", "neighborhood_id", "current", _percentile(F.col("_lower"), F.col("_n")).alias("pct_nb"))
    in_city = df.where(F.col("city").isNotNull())
    by_city = value_counts(in_city, ["as_of", "state", "city"], "current").select(
        "as_of", "state", "city", "current", _percentile(F.col("_lower"), F.col("_n")).alias("pct_city"))
    ratio = F.try_divide((F.col("current") * F.col("_k")).cast("decimal(24,2)"),
                         F.col("_s").cast("decimal(24,2)"))
    return (df.join(sums, ["as_of", "neighborhood_id"], "left")
            .hint("merge").join(by_nb, ["as_of", "neighborhood_id", "current"], "left")
            .hint("merge").join(by_city, ["as_of", "state", "city", "current"], "left")
            .select(*priced.columns, ratio.alias("ratio"), "pct_nb", "pct_city"))


def _position_columns() -> list[Column]:
    return [round_decimal(F.col("ratio"), 8, 4).alias("price_vs_neighborhood_avg"),
            round_decimal(F.col("pct_nb"), 5, 2).alias("price_percentile_neighborhood"),
            round_decimal(F.col("pct_city"), 5, 2).alias("price_percentile_city")]


def market_position_columns(mp: DataFrame) -> DataFrame:
    return mp.select("as_of", "property_id", *_position_columns())


def _neighborhood_rows(neighborhoods: DataFrame, cutoffs: Instants) -> DataFrame:
    return neighborhoods.select(F.col("id").alias("neighborhood_id"),
                                F.explode(_instants(cutoffs)).alias("as_of"))


def _mean(total: Column, n: Column) -> Column:
    return F.try_divide(total.cast("decimal(30,13)"), n.cast("decimal(20,0)"))


def neighborhood_market(priced: DataFrame, neighborhoods: DataFrame, cutoffs: Instants) -> DataFrame:
    """Per neighborhoods row and T: mean and median current price, mean price per square foot,
    active and new listing counts."""
    cur = F.col("current")
    per_sqft = F.when(F.col("square_feet") > 0, cur / F.col("square_feet").cast("decimal(10,0)"))
    T = F.col("as_of")
    grouped = (priced.where(F.col("neighborhood_id").isNotNull())
               .groupBy("as_of", "neighborhood_id")
               .agg(F.sum(cur).alias("_s"), F.count(F.lit(1)).alias("_n"),
                    F.sum(per_sqft).alias("_ps"), F.count(per_sqft).alias("_pn"),
                    F.count_if(F.col("listing_date") > T - _days(7)).alias("_new")))
    med = medians(priced.where(F.col("neighborhood_id").isNotNull()), ["as_of", "neighborhood_id"], "current")
    return (_neighborhood_rows(neighborhoods, cutoffs)
            .join(grouped, ["as_of", "neighborhood_id"], "left")
            .join(med, ["as_of", "neighborhood_id"], "left")
            .select("as_of", "neighborhood_id",
                    round_decimal(_mean(F.col("_s"), F.col("_n")), 12, 2).alias("avg_price"),
                    round_decimal(F.col("median"), 12, 2).alias("median_price"),
                    round_decimal(_mean(F.col("_ps"), F.col("_pn")), 8, 2).alias("price_per_sqft_avg"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("total_active_listings"),
                    F.coalesce(F.col("_new"), F.lit(0)).cast("int").alias("new_listings_7d")))


def neighborhood_activity(rows: DataFrame, neighborhoods: DataFrame, cutoffs: Instants) -> DataFrame:
    """Per neighborhoods row and T: 7-day views and mean days on market of its listings
    (also ``_views`` and ``_n`` for the activity rate). ``rows`` are listings with engagement."""
    days = _age_columns()[0]
    grouped = (rows.where(F.col("neighborhood_id").isNotNull())
               .select("as_of", "neighborhood_id", "views_last_7d", days)
               .groupBy("as_of", "neighborhood_id")
               .agg(F.sum("views_last_7d").alias("_views"), F.count(F.lit(1)).alias("_n"),
                    F.sum("days_on_market").alias("_days")))
    return (_neighborhood_rows(neighborhoods, cutoffs)
            .join(grouped, ["as_of", "neighborhood_id"], "left")
            .select("as_of", "neighborhood_id",
                    F.coalesce(F.col("_views"), F.lit(0)).cast("int").alias("total_views_7d"),
                    round_decimal(_mean(F.col("_days"), F.col("_n")), 5, 1).alias("avg_days_on_market"),
                    F.coalesce(F.col("_views"), F.lit(0)).alias("_views"),
                    F.coalesce(F.col("_n"), F.lit(0)).alias("_n")))


def _pct_change(now: Column, before: Column) -> Column:
    return F.try_divide(((now - before) * 100).cast("decimal(25,2)"), before.cast("decimal(22,2)"))


def neighborhood_trends(priced: DataFrame, neighborhoods: DataFrame, cutoffs: Instants) -> DataFrame:
    """Per neighborhoods row and T: percentage change of summed prices over 7 and 30 days,
    over listings already listed at T - d (unrounded ``_pct_30`` kept for scores)."""
    T = F.col("as_of")
    cur = F.col("current")
    sums = []
    for d in (7, 30):
        listed = F.col("listing_date") <= T - _days(d)
        sums += [F.sum(F.when(listed, cur)).alias(f"_now_{d}"),
                 F.sum(F.when(listed, F.col(f"at_{d}"))).alias(f"_then_{d}")]
    grouped = (priced.where(F.col("neighborhood_id").isNotNull())
               .groupBy("as_of", "neighborhood_id").agg(*sums))
    joined = _neighborhood_rows(neighborhoods, cutoffs).join(grouped, ["as_of", "neighborhood_id"], "left")
    p7 = _pct_change(F.col("_now_7"), F.col("_then_7"))
    p30 = _pct_change(F.col("_now_30"), F.col("_then_30"))
    return joined.select("as_of", "neighborhood_id",
                         round_decimal(p7, 6, 3).alias("price_change_7d_pct"),
                         round_decimal(p30, 6, 3).alias("price_change_30d_pct"),
                         F.lit(None).cast("int").alias("inventory_change_7d"),
                         p30.alias("_pct_30"))


def neighborhood_context(rows: DataFrame, activity: DataFrame, trends: DataFrame) -> DataFrame:
    """``rows`` of listings with their neighborhood's 7-day views per active listing relative to the highest
    such rate, and its 30-day price trend; 0 when undefined (unrounded ``_trend`` kept)."""
    rates = (activity.where(F.col("_n") > 0)
             .select("as_of", "neighborhood_id", "_views", "_n",
                     F.try_divide(F.col("_views").cast("decimal(20,0)"), F.col("_n").cast("decimal(20,0)")).alias("_rate")))
    top = (rates.groupBy("as_of")
           .agg(F.max_by(F.struct("_views", "_n"), "_rate").alias("_top")))  # one row per T
    nb = (rates.join(F.broadcast(top), "as_of")
          .join(trends.select("as_of", "neighborhood_id", "_pct_30"), ["as_of", "neighborhood_id"], "left"))
    v, n = F.col("_views").cast("decimal(20,0)"), F.col("_n").cast("decimal(20,0)")
    tv, tn = F.col("_top._views").cast("decimal(20,0)"), F.col("_top._n").cast("decimal(20,0)")
    score = F.try_divide((v * tn * 100).cast("decimal(38,0)"), (n * tv).cast("decimal(38,0)"))
    nb = nb.select("as_of", "neighborhood_id", score.alias("_score"),
                   (F.col("_pct_30") / 100).alias("_trend"))
    joined = rows.join(nb, ["as_of", "neighborhood_id"], "left")
    score = F.coalesce(F.col("_score"), F.lit(0))
    trend = F.coalesce(F.col("_trend"), F.lit(0))
    return joined.select(*rows.columns,
                         round_decimal(score, 5, 2).alias("neighborhood_activity_score"),
                         round_decimal(trend, 8, 4).alias("neighborhood_price_trend"),
                         trend.alias("_trend"))


def _score_columns() -> list[Column]:
    """Demand = 100 e / (e + 20) with e = 7-day views + 3 favorites + 5 contacts; investment
    mixes the neighborhood percentile, demand and the price trend."""
    e = (F.col("views_last_7d") + 3 * F.col("favorites_count") + 5 * F.col("contact_requests_count")).cast("decimal(20,0)")
    demand = (e * 100).cast("decimal(24,0)") / (e + 20).cast("decimal(20,0)")
    d = demand.cast("decimal(30,16)")
    trend_term = F.least(F.greatest(F.lit(50) + F.col("_trend").cast("decimal(30,16)") * 500, F.lit(0)), F.lit(100))
    pct = F.col("pct_nb").cast("decimal(30,16)")
    invest = (F.lit(100) - pct) * F.lit(0.4).cast("decimal(2,1)") + d * F.lit(0.3).cast("decimal(2,1)") \
        + trend_term.cast("decimal(30,16)") * F.lit(0.3).cast("decimal(2,1)")
    return [round_decimal(demand, 5, 2).alias("demand_score"),
            F.when(pct.isNotNull(), round_decimal(invest, 5, 2)).alias("investment_score")]


PROPERTY_FEATURE_COLUMNS = [
    "property_id", "current_price", "price_per_sqft", "price_change_7d", "price_change_30d",
    "price_volatility_30d", "price_vs_neighborhood_avg", "price_percentile_neighborhood",
    "price_percentile_city", "views_last_24h", "views_last_7d", "views_last_30d",
    "favorites_count", "contact_requests_count", "days_on_market", "listing_recency_score",
    "neighborhood_activity_score", "neighborhood_price_trend", "demand_score",
    "investment_score", "updated_at"]

NEIGHBORHOOD_FEATURE_COLUMNS = [
    "neighborhood_id", "avg_price", "median_price", "price_per_sqft_avg",
    "total_active_listings", "new_listings_7d", "total_views_7d", "avg_days_on_market",
    "price_change_7d_pct", "price_change_30d_pct", "inventory_change_7d", "updated_at"]


class FeatureSet:
    """All feature pieces for a list of cut-offs, each built once and shared by every piece
    that uses it, so the combined plan holds one copy of each sub-plan (and Spark reuses the
    shared shuffles)."""

    def __init__(self, listings: DataFrame, changes: DataFrame, interactions: DataFrame,
                 neighborhoods: DataFrame, cutoffs: Instants):
        self.cutoffs = sorted(set(cutoffs))
        self.listings, self.changes = listings, changes
        self.interactions, self.neighborhoods = interactions, neighborhoods
        self._built: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    @property
    def priced(self) -> DataFrame:
        return self._once("priced", lambda: priced_population(self.listings, self.changes, self.cutoffs))

    @property
    def pop(self) -> DataFrame:
        return self.priced

    @property
    def engaged(self) -> DataFrame:
        return self._once("engaged", lambda: with_engagement(self.priced, self.interactions, self.cutoffs))

    def prices(self) -> DataFrame:
        return self._once("prices", lambda: price_features(self.priced))

    def volatility(self) -> DataFrame:
        return self._once("volatility", lambda: with_volatility(
            self.pop.select("as_of", "property_id"), self.changes, self.cutoffs))

    def position(self) -> DataFrame:
        return self._once("position", lambda: market_position(self.priced, self.neighborhoods))

    def engagement(self) -> DataFrame:
        return self.engaged.select("as_of", "property_id", *ENGAGEMENT_COLUMNS)

    def age(self) -> DataFrame:
        return self._once("age", lambda: listing_age(self.pop))

    def market(self) -> DataFrame:
        return self._once("market", lambda: neighborhood_market(self.priced, self.neighborhoods, self.cutoffs))

    def activity(self) -> DataFrame:
        return self._once("activity", lambda: neighborhood_activity(
            self.engaged, self.neighborhoods, self.cutoffs))

    def trends(self) -> DataFrame:
        return self._once("trends", lambda: neighborhood_trends(self.priced, self.neighborhoods, self.cutoffs))

    def context(self) -> DataFrame:
        return self._once("context", lambda: neighborhood_context(
            self.pop.select("as_of", "property_id", "neighborhood_id"), self.activity(), self.trends()).drop("neighborhood_id"))

    def scores(self) -> DataFrame:
        return self._complete(self.engaged).select("as_of", "property_id", *_score_columns())

    def _complete(self, rows: DataFrame) -> DataFrame:
        """Listings with prices and engagement, and what their neighborhoods and cities add to them."""
        activity = neighborhood_activity(rows, self.neighborhoods, self.cutoffs)
        trends = neighborhood_trends(rows, self.neighborhoods, self.cutoffs)
        return market_position(neighborhood_context(rows, activity, trends), self.neighborhoods)

    def property_features(self) -> DataFrame:
        """All features of each listing, on the one row that its facts are joined to.

        With several cut-offs these rows are stored first, as Spark would build them anew for every
        sum and rank within a neighborhood or city."""
        rows = with_volatility(self.engaged.where(F.col("property_id").isNotNull()).select(
            "as_of", "property_id", "neighborhood_id", "square_feet", "listing_date", "current", "at_7", "at_30",
            *ENGAGEMENT_COLUMNS), self.changes, self.cutoffs)
        if len(self.cutoffs) > 1:
            rows = stored(rows)
        out = self._complete(rows).select("*", *_price_columns(), *_position_columns(), *_age_columns(), *_score_columns())
        return out.withColumn("updated_at", F.col("as_of")).select("as_of", *PROPERTY_FEATURE_COLUMNS)

    def neighborhood_features(self) -> DataFrame:
        key = ["as_of", "neighborhood_id"]
        out = (self.market()
               .join(self.activity().drop("_views", "_n"), key)
               .join(self.trends().drop("_pct_30"), key))
        return out.withColumn("updated_at", F.col("as_of")).select("as_of", *NEIGHBORHOOD_FEATURE_COLUMNS)


def approx_median_price(priced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median current price per neighborhood and T from a quantile sketch.

    ``percentile_approx`` returns an actual value whose rank is within ``n / accuracy`` of the
    middle; the sketch is merged map-side, so no group is gathered in one task.
    """
    return (priced.where(F.col("neighborhood_id").isNotNull())
            .groupBy("as_of", "neighborhood_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.percentile_approx("current", 0.5, accuracy).alias("m"))
            .select("as_of", "neighborhood_id", "listings",
                    F.col("m").cast("decimal(12,2)").alias("approx_median_price")))


def approx_percentiles(mp: DataFrame) -> DataFrame:
    """Neighborhood and city percentiles as doubles (from the exact two-level ranks, so the
    error is zero, inside any stated band)."""
    return mp.select("as_of", "property_id",
                     F.col("pct_nb").cast("double").alias("price_percentile_neighborhood"),
                     F.col("pct_city").cast("double").alias("price_percentile_city"))
