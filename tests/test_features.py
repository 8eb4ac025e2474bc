"""Feature tables against a brute-force exact computation, and hand-worked cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import features as ft
from parcelflow.plans import features
from tests.brute_features import features as brute_features
from tests.support import assert_same_rows, folder

T = dt.datetime(2026, 3, 25, 12, 0, 0)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def expected(request):
    return request.param, brute_features(folder(request.param), T)


def _by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def _compare(got, want, columns):
    assert set(got) == set(want)
    bad = [(k, c, got[k][c], want[k][c]) for k in want for c in columns
           if not (got[k][c] == want[k][c] or (got[k][c] is None and want[k][c] is None))]
    assert not bad, bad[:10]


def test_property_features(spark, expected):
    data, (rows, _) = expected
    got = _by_key(features.property_features(spark, folder(data), T), "property_id")
    cols = [c for c in ft.PROPERTY_FEATURE_COLUMNS if c not in ("property_id", "updated_at")]
    _compare(got, rows, cols)
    assert {r["updated_at"] for r in got.values()} == {T}


def test_neighborhood_features(spark, expected):
    data, (_, hood) = expected
    got = _by_key(features.neighborhood_features(spark, folder(data), T), "neighborhood_id")
    cols = [c for c in ft.NEIGHBORHOOD_FEATURE_COLUMNS if c not in ("neighborhood_id", "updated_at")]
    _compare(got, hood, cols)


def test_percentiles_and_ratios_example(spark):
    listings = spark.createDataFrame(
        [(i, f"P{i}", 1, 1, Decimal(p), 100, T - dt.timedelta(days=1), True)
         for i, p in enumerate([100, 200, 200, 300])],
        "id bigint, property_id string, neighborhood_id int, property_type_id int, "
        "price decimal(12,2), square_feet int, listing_date timestamp_ntz, is_active boolean")
    changes = spark.createDataFrame([], "id bigint, property_id string, old_price decimal(12,2), "
                                        "new_price decimal(12,2), change_date timestamp_ntz")
    hoods = spark.createDataFrame([(1, "N", "C", "S")], "id int, name string, city string, state string")
    mp = ft.market_position_columns(ft.market_position(ft.priced_population(listings, changes, [T]), hoods))
    got = sorted((r.price_vs_neighborhood_avg, r.price_percentile_neighborhood, r.price_percentile_city)
                 for r in mp.collect())
    assert got == [(Decimal("0.5000"), Decimal("0.00"), Decimal("0.00")),
                   (Decimal("1.0000"), Decimal("33.33"), Decimal("33.33")),
                   (Decimal("1.0000"), Decimal("33.33"), Decimal("33.33")),
                   (Decimal("1.5000"), Decimal("100.00"), Decimal("100.00"))]


def test_views_window_edges(spark):
    listings = spark.createDataFrame([(1, "P", 1, Decimal(1), 10, T - dt.timedelta(days=3), True)],
                                     "id bigint, property_id string, neighborhood_id int, price decimal(12,2), "
                                     "square_feet int, listing_date timestamp_ntz, is_active boolean")
    views = spark.createDataFrame(
        [(1, "P", "view", T - dt.timedelta(hours=24)), (2, "P", " View", T), (3, "P", "view", T + dt.timedelta(seconds=1))],
        "id bigint, property_id string, interaction_type string, interaction_date timestamp_ntz")
    pop = ft.population(listings, [T])
    r = ft.engagement(views, pop, [T]).collect()[0]
    assert (r.views_last_24h, r.views_last_7d, r.views_last_30d) == (1, 2, 2)


def test_daily_rows_depend_only_on_their_own_instant(spark):
    d = folder("odd")
    daily = features.property_features_daily(spark, d, dt.date(2026, 3, 20), dt.date(2026, 3, 22))
    one = features.property_features(spark, d, dt.datetime(2026, 3, 21))
    day = daily.where(daily.updated_at == dt.datetime(2026, 3, 21))
    assert sorted(map(tuple, day.collect())) == sorted(map(tuple, one.collect()))


def test_approx_median_within_rank_band(spark, expected):
    data, (rows, _) = expected
    got = features.neighborhood_median_price_approx(spark, folder(data), T).collect()
    by_nb = {}
    for r in rows.values():
        if r["l"]["neighborhood_id"] is not None:
            by_nb.setdefault(r["l"]["neighborhood_id"], []).append(r["cur"])
    assert {g.neighborhood_id for g in got} == set(by_nb)
    for g in got:
        prices = sorted(by_nb[g.neighborhood_id])
        n = len(prices)
        assert g.listings == n
        target = -(-n // 2)
        ranks = [i + 1 for i, p in enumerate(prices) if p == g.approx_median_price]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_percentiles_within_one_point(spark, expected):
    data, (rows, _) = expected
    got = {r.property_id: r for r in features.market_position_approx(spark, folder(data), T).collect()}
    assert set(got) == set(rows)
    for pid, r in rows.items():
        for col, exact in (("price_percentile_neighborhood", r["pct_nb"]), ("price_percentile_city", r["pct_city"])):
            value = getattr(got[pid], col)
            assert (value is None) == (exact is None)
            if exact is not None:
                assert abs(value - float(exact)) <= 1 and 0 <= value <= 100


def test_rows_after_the_instant_change_nothing(spark):
    from parcelflow.operators.features import FeatureSet
    from parcelflow.sources import tables as tb
    d = folder("odd")
    read = {n: tb.read_table(spark, d, n) for n in (tb.LISTINGS, tb.PRICE_CHANGES, tb.INTERACTIONS, tb.NEIGHBORHOODS)}
    later = T + dt.timedelta(seconds=1)
    # Made-up rows dated after the instant: a price change, views and a new listing.
    changes = read[tb.PRICE_CHANGES].unionByName(read[tb.PRICE_CHANGES].limit(50).selectExpr(
        "id + 1000000 AS id", "property_id", "old_price", "new_price * 2 AS new_price",
        f"TIMESTAMP_NTZ '{later}' AS change_date", "change_reason"))
    views = read[tb.INTERACTIONS].unionByName(read[tb.INTERACTIONS].limit(50).selectExpr(
        "id + 1000000 AS id", "property_id", "user_id", "'view' AS interaction_type",
        f"TIMESTAMP_NTZ '{later}' AS interaction_date", "session_id", "device_type", "source"))
    listings = read[tb.LISTINGS].unionByName(read[tb.LISTINGS].limit(5).selectExpr(
        "id + 1000000 AS id", "concat(property_id, 'X') AS property_id", "neighborhood_id",
        "property_type_id", "price", "bedrooms", "bathrooms", "square_feet", "lot_size_sqft",
        "year_built", f"TIMESTAMP_NTZ '{later}' AS listing_date", "true AS is_active", "latitude", "longitude"))
    base = FeatureSet(read[tb.LISTINGS], read[tb.PRICE_CHANGES], read[tb.INTERACTIONS], read[tb.NEIGHBORHOODS], [T])
    more = FeatureSet(listings, changes, views, read[tb.NEIGHBORHOODS], [T])
    for a, b in ((base.property_features(), more.property_features()),
                 (base.neighborhood_features(), more.neighborhood_features())):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    from parcelflow.plans import events
    d = folder("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [tuple(r) for r in events.neighborhood_stats(spark, d).collect()]
        b = [tuple(r) for r in features.market_position(spark, d, T).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert_same_rows([tuple(r) for r in events.neighborhood_stats(spark, d).collect()], a, "stats")
        assert_same_rows([tuple(r) for r in features.market_position(spark, d, T).collect()], b, "position")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_facts_are_joined_to_each_listing_once(spark):
    from parcelflow.operators.features import FeatureSet
    day = "TIMESTAMP_NTZ '2026-03-01'"
    listings = spark.range(1, 4).selectExpr("id", "concat('P', id % 2) AS property_id", "1 AS neighborhood_id", "100 * id AS price", "10 AS square_feet",
                                            f"{day} AS listing_date", "true AS is_active").withColumn("price", F.col("price").cast("decimal(12,2)"))
    changes = spark.range(1, 3).selectExpr("id", "'P0' AS property_id", "CAST(100 AS decimal(12,2)) AS old_price", "CAST(110 AS decimal(12,2)) AS new_price",
                                           f"{day} AS change_date")
    views = spark.range(5).selectExpr("id", "'P1' AS property_id", "'view' AS interaction_type", f"{day} AS interaction_date")
    hoods = spark.createDataFrame([(1, "S", "C")], "id int, state string, city string")
    found = FeatureSet(listings, changes, views, hoods, [dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)]).property_features()
    got = sorted((r.as_of.day, r.property_id, int(r.current_price), r.views_last_7d) for r in found.collect())
    assert got == [(d, *row) for d in (2, 3) for row in (("P0", 110, 0), ("P1", 100, 5), ("P1", 300, 5))]
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().split("\n") if "Join" in line]
    assert joins and not any("property_id" in line for line in joins)
