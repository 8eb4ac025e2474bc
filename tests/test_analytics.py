"""Windowed analytics, alerts and feed lines against brute force and hand-worked cases."""

import datetime as dt
import decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from parcelflow.functions.numbers import fixed_text, half_up_decimal
from parcelflow.operators import analytics as an
from parcelflow.plans import events
from tests import brute
from tests.support import assert_same_rows, folder


def envelopes(data):
    return pq.read_table(f"{folder(data)}/estate_messages.parquet").to_pylist()


def _time(r):
    t = r["timestamp"] if r["timestamp"] is not None else r["arrival"]
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _naive(rows):
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows]


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_neighborhood_stats(spark, data):
    rows = brute.decode(envelopes(data), "property-listings")
    expected = []
    for (start, key), g in brute.windowed(rows, "neighborhood_id", 5, _time).items():
        prices = [r["price"] for r in g]
        expected.append((start, key, len(g), sum(prices) / len(g), min(prices), max(prices),
                         sum(r["square_feet"] for r in g) / len(g)))
    got = events.neighborhood_stats(spark, folder(data)).select(
        "window_start", "neighborhood_id", "count", "avg_price", "min_price", "max_price",
        "avg_square_feet").collect()
    assert_same_rows(_naive(got), expected, "neighborhood_stats")


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_interaction_counts_and_hot_properties(spark, data):
    rows = brute.decode(envelopes(data), "property-interactions")
    counts = [(s, k, len(g)) for (s, k), g in brute.windowed(rows, "property_id", 10, _time).items()]
    got = events.interaction_counts(spark, folder(data)).select(
        "window_start", "property_id", "interaction_count").collect()
    assert_same_rows(_naive(got), counts, "interaction_counts")
    hot = events.hot_properties(spark, folder(data)).select(
        "window_start", "property_id", "interaction_count").collect()
    assert_same_rows(_naive(hot), [c for c in counts if c[2] > 5], "hot_properties")


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_market_trends(spark, data):
    rows = brute.decode(envelopes(data), "market-events")
    expected = []
    for (start, key), g in brute.windowed(rows, "neighborhood_id", 60, _time).items():
        avg = sum(r["impact_score"] for r in g) / len(g)
        label = "POSITIVE" if avg > 0.3 else "NEGATIVE" if avg < -0.3 else "NEUTRAL"
        expected.append((start, key, avg, len(g), label, start + dt.timedelta(hours=1)))
    got = events.market_trends(spark, folder(data)).select(
        "window_start", "neighborhood_id", "avg_impact_score", "event_count", "trend_direction",
        "timestamp").collect()
    assert_same_rows(_naive(got), expected, "market_trends")


def test_window_boundaries(spark):
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    df = spark.createDataFrame([
        ("3", 300000.0, 1000, t0), ("3", 500000.0, 0, t0 + dt.timedelta(minutes=4, seconds=59)),
        ("3", 100000.0, 10, t0 + dt.timedelta(minutes=5))],
        "neighborhood_id string, price double, square_feet int, timestamp timestamp")
    got = an.neighborhood_stats(df, F.col("timestamp")).orderBy("window_start").collect()
    assert [(r["count"], r.avg_price, r.min_price, r.max_price, r.avg_square_feet) for r in got] == [
        (2, 400000.0, 300000.0, 500000.0, 500.0), (1, 100000.0, 100000.0, 100000.0, 10.0)]


def test_hot_property_threshold(spark):
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows = [("A", t0)] * 5 + [("B", t0)] * 6 + [("C", t0 + dt.timedelta(minutes=7))] * 3 \
        + [("C", t0 + dt.timedelta(minutes=10))] * 3
    df = spark.createDataFrame(rows, "property_id string, timestamp timestamp")
    hot = an.hot_properties(an.interaction_counts(df, F.col("timestamp"))).collect()
    assert [(r.property_id, r.interaction_count) for r in hot] == [("B", 6)]


def test_trend_bands(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [("a", 0.3, t0), ("b", 0.31, t0), ("c", -0.3, t0), ("d", -0.31, t0), ("e", 1.0, t0), ("e", -1.0, t0)]
    df = spark.createDataFrame(rows, "neighborhood_id string, impact_score double, timestamp timestamp")
    got = {r.neighborhood_id: (r.trend_direction, r.event_count)
           for r in an.market_trends(df, F.col("timestamp")).collect()}
    assert got == {"a": ("NEUTRAL", 1), "b": ("POSITIVE", 1), "c": ("NEUTRAL", 1),
                   "d": ("NEGATIVE", 1), "e": ("NEUTRAL", 2)}


def test_alert_levels(spark):
    pcts = [10.0, -10.0, 10.01, 15.0, -15.01, 20.0, 20.01, -25.0, 0.0, float("nan")]
    df = spark.createDataFrame([("P", p, "r", None) for p in pcts],
                               "property_id string, change_percentage double, change_reason string, timestamp timestamp")
    got = [(r.change_percentage, r.alert_level)
           for r in an.price_alerts(an.significant_price_changes(df)).collect()]
    assert got == [(10.01, "LOW"), (15.0, "LOW"), (-15.01, "MEDIUM"), (20.0, "MEDIUM"),
                   (20.01, "HIGH"), (-25.0, "HIGH")]


def _exact_text(x: float, digits: int) -> str:
    q = decimal.Decimal(x).quantize(decimal.Decimal(1).scaleb(-digits), rounding=decimal.ROUND_HALF_UP)
    return f"{q:.{digits}f}"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e7, max_value=1e7, allow_nan=False),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda k: k / 1000 + 0.0005),
    st.sampled_from([1.005, 0.125, 2.675, -0.125, 1.115, 0.0, -0.0, -0.004, 123456.785])),
    min_size=1, max_size=30))
def test_fixed_text_rounds_exact_value_half_up(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.t for r in df.select(fixed_text(F.col("x"), 2).alias("t")).collect()]
    assert got == [_exact_text(x, 2) for x in xs]
    dec = [r.d for r in df.select(half_up_decimal(F.col("x"), 12, 2).alias("d")).collect()]
    assert [str(d) for d in dec] == [_exact_text(x, 2) if _exact_text(x, 2) != "-0.00" else "0.00" for x in xs]


def test_report_line_formats(spark):
    lines = {r.label: r.line for r in events.report_lines(spark, folder("odd")).collect()}
    assert lines["NEW_LISTING"].startswith("NEW_LISTING> PropertyListing{id='")
    assert lines["PRICE_ALERT"].startswith("PRICE_ALERT> PriceAlert{property='")
    assert lines["HOT_PROPERTY"].startswith("HOT_PROPERTY> (PROP_")
    assert "priceRange=[" in lines["NEIGHBORHOOD_STATS"]
    assert lines["MARKET_TREND"].startswith("MARKET_TREND> MarketTrend{neighborhood='")


def _money(x):
    return "null" if x is None else _exact_text(x, 2)


def test_listing_and_alert_lines_match_brute_force(spark):
    d = folder("odd")
    env = envelopes("odd")
    listings = brute.decode(env, "property-listings")
    want = [f"NEW_LISTING> PropertyListing{{id='{r['property_id']}', neighborhood='{r['neighborhood_id']}', "
            f"price={_money(r['price'])}, bedrooms={r['bedrooms']}, sqft={r['square_feet']}}}"
            .replace("'None'", "'null'") for r in listings]
    changes = brute.decode(env, "price-changes")
    for r in changes:
        p = r["change_percentage"]
        if abs(p) > 10:
            level = "HIGH" if abs(p) > 20 else "MEDIUM" if abs(p) > 15 else "LOW"
            want.append(f"PRICE_ALERT> PriceAlert{{property='{r['property_id']}', change={_money(p)}%, "
                        f"level='{level}', reason='{r['change_reason']}'}}".replace("'None'", "'null'"))
    got = [r.line for r in events.report_lines(spark, d).where(
        F.col("label").isin("NEW_LISTING", "PRICE_ALERT")).collect()]
    assert sorted(got) == sorted(want)


def test_enrichment_keeps_unmatched_rows(spark):
    d = folder("odd")
    from parcelflow.plans import tables
    listings = {r["property_id"]: r for r in pq.read_table(f"{d}/property_listings.parquet").to_pylist()}
    hoods = {r["id"]: r for r in pq.read_table(f"{d}/neighborhoods.parquet").to_pylist()}
    alerts = events.price_alerts(spark, d).collect()
    got = tables.price_alert_enrichment(spark, d).collect()
    assert len(got) == len(alerts)
    for r in got:
        l = listings.get(r.property_id)
        assert r.listing_price == (l["price"] if l else None)
        n = hoods.get(l["neighborhood_id"]) if l else None
        assert r.neighborhood_name == (n["name"] if n else None) and r.city == (n["city"] if n else None)
    hot = tables.hot_property_details(spark, d).collect()
    assert len(hot) == events.hot_properties(spark, d).count()
    for r in hot:
        l = listings.get(r.property_id)
        assert r.price == (l["price"] if l else None) and r.is_active == (l["is_active"] if l else None)


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_market_event_daily_summary(spark, data):
    rows = brute.decode(envelopes(data), "market-events")
    groups = {}
    for r in rows:
        groups.setdefault((_time(r).date(), r["neighborhood_id"], r["event_type"]), []).append(r["impact_score"])
    expected = [(d, n, e, len(v), sum(v) / len(v), min(v), max(v)) for (d, n, e), v in groups.items()]
    got = events.market_event_daily_summary(spark, folder(data)).select(
        "day", "neighborhood_id", "event_type", "events", "avg_impact_score", "min_impact_score",
        "max_impact_score").collect()
    assert_same_rows([tuple(r) for r in got], expected, "daily summary")
