"""Look-ups in time, nearest neighbours, row versions and inventories against brute force."""

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from parcelflow.operators import history, nearby
from parcelflow.plans import changes, features
from tests import brute_features as bf
from tests.support import folder

T = dt.datetime(2026, 3, 25, 12)
WEEK = dt.timedelta(days=7)
DATA = ["sf0.01", "odd"]


def table(data, name):
    return pq.read_table(f"{folder(data)}/{name}.parquet").to_pylist()


def plain(kind):
    return (kind or "").strip().lower()


def population(data):
    return [x for x in table(data, "property_listings") if x["is_active"] and x["listing_date"] and x["listing_date"] <= T]


def prices(data):
    """``price_at(listing, t)``: the last new price until ``t`` by date and id, or the listing's own."""
    by = defaultdict(list)
    for c in table(data, "price_changes"):
        if c["new_price"] is not None and c["change_date"] is not None:
            by[c["property_id"]].append((c["change_date"], c["id"], c["new_price"]))
    return lambda x, t: max([c for c in by[x["property_id"]] if c[0] <= t], default=(0, 0, x["price"]))[2]


@pytest.mark.parametrize("data", DATA)
def test_price_change_response(spark, data):
    views = defaultdict(list)
    for i in table(data, "property_interactions"):
        if plain(i["interaction_type"]) == "view" and i["interaction_date"]:
            views[i["property_id"]].append(i["interaction_date"])
    want = {}
    for c in table(data, "price_changes"):
        t = c["change_date"]
        if t and t + WEEK <= T:
            own = views[c["property_id"]]
            pct = None if c["new_price"] is None or not c["old_price"] else float(c["new_price"] - c["old_price"]) / float(c["old_price"]) * 100
            want[c["id"]] = (c["property_id"], t, pct, sum(t - WEEK < v <= t for v in own), sum(t < v <= t + WEEK for v in own))
    got = {r[0]: tuple(r)[1:] for r in features.price_change_response(spark, folder(data)).collect()}
    assert got.keys() == want.keys() and all(got[i][:2] + got[i][3:] == want[i][:2] + want[i][3:] for i in want)
    assert all(got[i][2] == want[i][2] or abs(got[i][2] - want[i][2]) < 1e-9 for i in want)


@pytest.mark.parametrize("data", DATA)
def test_favorite_price_alerts(spark, data):
    price_at, known, saved = prices(data), {x["property_id"]: x for x in population(data)}, {}
    for i in table(data, "property_interactions"):
        at, mark = i["interaction_date"], (i["user_id"], i["property_id"])
        if plain(i["interaction_type"]) == "favorite" and i["user_id"] is not None and at and at <= T and i["property_id"] in known:
            saved[mark] = max(saved.get(mark, at), at)
    want = {}
    for mark, at in saved.items():
        old, new = (price_at(known[mark[1]], t) for t in (at, T))
        if old and abs(moved := 100 * (new - old) / old) > 10:
            want[mark] = (at, old, new, "HIGH" if abs(moved) > 20 else "MEDIUM" if abs(moved) > 15 else "LOW")
    rows = features.favorite_price_alerts(spark, folder(data)).collect()
    assert {(r["user_id"], r["property_id"]): (r["saved_at"], r["saved_price"], r["current_price"], r["alert_level"]) for r in rows} == want
    assert all(math.isclose(r["change_percentage"], float(100 * (r["current_price"] - r["saved_price"]) / r["saved_price"])) for r in rows)


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, map(float, p)) for p in (a, b))
    part = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(part, 1))))


def all_nearest(points, k):
    groups = defaultdict(list)
    for key, group, lat, lon in points:
        if None not in (group, lat, lon):
            groups[group].append((key, (lat, lon)))
    return {(key, n + 1): (other, d) for own in groups.values() for key, at in own
            for n, (d, other) in enumerate(sorted((metres(at, place), other) for other, place in own if other != key)[:k])}


@pytest.mark.parametrize("data", DATA)
def test_comparable_listings(spark, data):
    price_at = prices(data)
    used = {x["property_id"]: x for x in population(data)}
    want = all_nearest([(p, x["property_type_id"], x["latitude"], x["longitude"]) for p, x in used.items()], 5)
    rows = features.comparable_listings(spark, folder(data)).collect()
    assert {(r["property_id"], r["rank"]): (r["comparable_id"], r["distance_m"]) for r in rows} == want
    assert all(r["current_price"] == bf.q(price_at(used[r["comparable_id"]], T), 2, 12) for r in rows)


def test_neighbours_at_poles_date_line_and_equal_places(spark):
    # Made-up places: a crowd at one spot, a cluster beside it, and lonely points far away.
    places = ([(10.0, 20.0)] * 30 + [(10.0 + i / 5000, 20.0) for i in range(20)] + [(0.0, 179.9999), (0.0, -179.9999), (0.0, 179.99), (0.0, -179.9)]
              + [(90.0, 0.0), (89.9999, 120.0), (89.9999, -60.0), (-90.0, 5.0), (None, 1.0), (45.0, None)])
    points = [(f"p{i * 7 % 61:02d}", i % 2 if i < 50 else 0, lat, lon) for i, (lat, lon) in enumerate(places)] + [("alone", 9, 1.0, 1.0), ("none", None, 1.0, 1.0)]
    found = nearby.nearest(spark.createDataFrame(points, "id string, kind int, latitude double, longitude double"), "kind", "id", 3)
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == all_nearest(points, 3)
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()


def versions_of(data):
    """(table, id, from): (image, operation, to) of every row version in the change log."""
    messages, found = {}, defaultdict(dict)
    for m in table(data, "change_messages"):
        copy, mark = (m["timestamp"], m["partition"], m["offset"]), (m["topic"], m["key"], m["value"])
        messages[mark] = min(messages.get(mark, copy), copy)
    for (topic, _, value), copy in messages.items():
        try:
            image = json.loads(value or "", parse_float=Decimal)
        except ValueError:
            continue
        if isinstance(image, dict) and type(image.get("id")) is int:
            ms = image.get("__ts_ms")
            ms = copy[0].timestamp() * 1000 // 1 if ms is None else int(ms)
            versions = found[topic.rsplit(".")[-1], image["id"]]
            versions[ms] = max(versions.get(ms, (copy, image)), (copy, image), key=lambda v: v[0])
    want = {}
    for record, versions in found.items():
        times = sorted(versions)
        for start, end in zip(times, [*times[1:], None]):
            image = versions[start][1]
            if image.get("__op") != "d":
                want[*record, start] = ({k: v for k, v in image.items() if not k.startswith("__")}, image.get("__op"), end)
    return want


@pytest.mark.parametrize("data", DATA)
def test_row_history(spark, data):
    want = versions_of(data)
    rows = changes.row_history(spark, folder(data)).collect()
    got = {(r[0], r[1], r["valid_from_ms"]): (json.loads(r["data"], parse_float=Decimal), r["operation"], r["valid_to_ms"]) for r in rows}
    assert len(rows) == len(want) and got == want


@pytest.mark.parametrize("data", DATA)
def test_snapshot_inventory(spark, data):
    exports, active = set(), defaultdict(set)
    for x in table(data, "listing_snapshots"):
        exports.add(x["snapshot_at"])
        if x["is_active"] and x["listing_date"] and x["listing_date"] <= x["snapshot_at"]:
            active[x["snapshot_at"], x["neighborhood_id"]].add(x["id"])
    want = {(t, n["id"]): (len(active[t, n["id"]]), len(active[t, n["id"]]) - len(active[t - WEEK, n["id"]]) if t - WEEK in exports else None)
            for t in exports for n in table(data, "neighborhoods")}
    rows = features.snapshot_inventory(spark, folder(data)).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("data", DATA)
def test_order_lifecycle(spark, data):
    orders, users = defaultdict(dict), defaultdict(list)
    for (name, record, start), (image, _, end) in versions_of(data).items():
        if name == "orders":
            orders[record][start] = image
        elif name == "users":
            users[record].append((start, end, image))
    want = {}
    for record, versions in orders.items():
        start, last = min(versions), versions[max(versions)]
        customer = versions[start].get("user_id")
        person = next((u for a, b, u in users[customer] if a <= start and (b is None or b > start)), {})
        reached = [min((t for t, v in versions.items() if v.get("status") == status), default=None) for status in ("processing", "completed", "cancelled")]
        number, price = last.get("quantity"), last.get("price")
        amount = None if None in (number, price) else number * bf.q(Decimal(str(price)), 2, 10)
        want[record] = (customer, person.get("name"), person.get("email"), amount, last.get("status"), start, *reached)
    rows = changes.order_lifecycle(spark, folder(data)).collect()
    assert len(rows) == len(want) and {r[0]: tuple(r)[1:] for r in rows} == want
    assert any(r["customer_name"] for r in rows)


def test_orders_keep_the_customer_of_their_time(spark):
    # Made-up versions: a user who is renamed, deleted and created again; orders without a known user.
    schema = "record_id long, data string, valid_from_ms long, valid_to_ms long"
    users = [(1, '{"name":"old","email":"o"}', 10, 20), (1, '{"name":"new","email":"n"}', 20, 30), (1, '{"name":"again"}', 40, None)]
    orders = [(n, f'{{"user_id":{user},"quantity":2,"price":"1.005","status":"processing"}}', at, None)
              for n, (user, at) in enumerate([(1, 9), (1, 10), (1, 19), (1, 20), (1, 30), (1, 40), (2, 15), ("null", 15), ("[1]", 15), (1, 2**60)])]
    found = history.order_lifecycle(spark.createDataFrame(orders, schema), spark.createDataFrame(users, schema)).orderBy("order_id").collect()
    assert [r["customer_name"] for r in found] == [None, "old", "old", "new", None, "again", None, None, None, "again"]
    assert {r["amount"] for r in found} == {Decimal("2.02")} and found[0]["processing_ms"] == 9


def still_listed(rows):
    """``rows`` of listing exports worked off one by one."""
    rows = list({(x["id"], x["snapshot_at"]): x for x in rows}.values())
    exports, seen = sorted({x["snapshot_at"] for x in rows}), defaultdict(list)
    for x in rows:
        if x["is_active"] and x["listing_date"] and x["listing_date"] <= x["snapshot_at"]:
            seen[x["id"]].append(x)
    lives = defaultdict(list)
    for own in seen.values():
        own.sort(key=lambda x: x["snapshot_at"])
        after = next((t for t in exports if t > own[-1]["snapshot_at"]), None)
        age = lambda t: (t.date() - own[0]["listing_date"].date()).days
        lives[own[0]["property_type_id"]].append((age(own[0]["snapshot_at"]), age(after or own[-1]["snapshot_at"]), after is not None))
    want = {}
    for kind, own in lives.items():
        share = 1.0
        for day in sorted({b for a, b, gone in own if gone and a < b}):
            risk, gone = sum(a < day <= b for a, b, _ in own), sum(g and a < day == b for a, b, g in own)
            share *= 1 - gone / risk
            want[kind, day] = (risk, gone, pytest.approx(share))
    return want


@pytest.mark.parametrize("data", DATA)
def test_time_on_market(spark, data):
    rows = changes.time_on_market(spark, folder(data)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == still_listed(table(data, "listing_snapshots")) and rows


def test_time_on_market_follows_listings_until_they_are_last_seen(spark):
    # Made-up exports in two weeks: of four listings one leaves at once, one comes back, one stays, one has no date.
    day = dt.datetime(2026, 1, 1)
    rows = [(i, day + WEEK * week, 1, active, day if i < 4 else None) for i, weeks in enumerate([(1, 0, 0, 0), (1, 0, 1, 0), (1, 1, 1, 1), (1, 1, 1, 1), (1, 1, 1, 1)])
            for week, active in enumerate(map(bool, weeks))]
    schema = "id long, snapshot_at timestamp_ntz, property_type_id int, is_active boolean, listing_date timestamp_ntz"
    found = history.time_on_market(spark.createDataFrame(rows + rows[:3], schema)).orderBy("age_days").collect()
    assert [tuple(r) for r in found] == [(1, 7, 4, 1, 0.75), (1, 21, 3, 1, pytest.approx(0.5))]
    assert history.time_on_market(spark.createDataFrame([], schema)).collect() == []
