"""How often listings will be viewed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from .views import ts_literal

WEEK = dt.timedelta(days=7)
# Weeks of average traffic that may be added to a listing's own; the past decides which number is used.
PRIORS = (0.05, 0.1, 0.2, 0.4, 0.8, 1.6, 3.2, 6.4)


def poisson_error(expected: Column, seen: Column) -> Column:
    """How badly an expected number of events fits the number seen; 0 when they are equal."""
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) - seen + expected


def view_forecast(listings: DataFrame, views: DataFrame, as_of: dt.datetime, weeks: int = 8) -> DataFrame:
    """``property_id, expected_views``: views that each listing can expect in the week after ``as_of``.

    The forecast is the listing's weekly mean over the last ``weeks``, drawn towards the mean of all listings as
    if it also had some weeks of average traffic. How many of these forecast best is found on the last known
    week, told from the weeks before it. Without any view all listings expect the same small number.
    """
    at, end = F.col("interaction_date"), ts_literal

    def seen(first: int, last: int) -> Column:
        """Views from ``first`` to ``last`` weeks before ``as_of``."""
        return F.count_if((at > end(as_of - first * WEEK)) & (at <= end(as_of - last * WEEK))).cast("double")

    known = (views.where((at > end(as_of - (weeks + 1) * WEEK)) & (at <= end(as_of))).groupBy("property_id")
             .agg(seen(weeks, 0).alias("now"), seen(weeks + 1, 1).alias("before"), seen(1, 0).alias("week")))
    rows = (listings.select("property_id").join(known, "property_id", "left")
            .fillna(0.0, ["now", "before", "week"]).checkpoint())
    count, now, before = rows.agg(F.count("*"), F.sum("now"), F.sum("before")).first()

    def expected(own: str, total: float | None, prior: float) -> Column:
        mean = ((total or 0.0) + 0.5) / (max(count, 1) * weeks)  # half a view more keeps it above zero
        return (F.col(own) + prior * mean) / (weeks + prior)

    errors = rows.agg(*[F.sum(poisson_error(expected("before", before, p), F.col("week"))) for p in PRIORS]).first()
    # Rounded, so that the order in which errors were summed can't decide between equal ones.
    prior = min(zip((round(e or 0.0, 6) for e in errors), PRIORS))[1]
    return rows.select("property_id", expected("now", now, prior).alias("expected_views"))
