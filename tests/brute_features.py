"""Brute-force property and neighborhood features for one instant, in exact decimals."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pyarrow.parquet as pq

getcontext().prec = 60
DAY = dt.timedelta(days=1)


def q(x, places, limit_digits=None):
    """Half-up rounding to ``places``; None when it does not fit ``limit_digits`` total digits."""
    if x is None:
        return None
    v = Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    if limit_digits is not None and abs(v) >= Decimal(10) ** (limit_digits - places):
        return None
    return v


def load(folder):
    return tuple(pq.read_table(f"{folder}/{n}.parquet").to_pylist()
                 for n in ("property_listings", "price_changes", "property_interactions", "neighborhoods"))


def features(folder, T):
    listings, changes, interactions, neighborhoods = load(folder)
    nb_by_id = {n["id"]: n for n in neighborhoods}
    pop = [l for l in listings if l["is_active"] is True and l["listing_date"] is not None
           and l["listing_date"] <= T]
    by_prop = defaultdict(list)
    for c in changes:
        if c["new_price"] is not None and c["change_date"] is not None:
            by_prop[c["property_id"]].append(c)

    def price_at(l, t):
        cs = [c for c in by_prop[l["property_id"]] if c["change_date"] <= t]
        return max(cs, key=lambda c: (c["change_date"], c["id"]))["new_price"] if cs else l["price"]

    inter = defaultdict(list)
    for i in interactions:
        if i["interaction_date"] is not None and i["interaction_date"] <= T:
            inter[i["property_id"]].append(i)

    rows = {}
    for l in pop:
        pid = l["property_id"]
        cur, p7, p30 = price_at(l, T), price_at(l, T - 7 * DAY), price_at(l, T - 30 * DAY)
        sq = l["square_feet"]
        pcts = [float(c["new_price"] - c["old_price"]) / float(c["old_price"]) * 100
                for c in changes if c["property_id"] == pid and c["change_date"] is not None
                and T - 30 * DAY < c["change_date"] <= T and c["new_price"] is not None
                and c["old_price"] is not None and c["old_price"] != 0]
        kinds = [((i["interaction_type"] or "").strip(" ").lower(), i["interaction_date"]) for i in inter[pid]]

        def views(d, kinds=kinds):
            return sum(1 for k, t in kinds if k == "view" and t > T - d)

        days = (T.date() - l["listing_date"].date()).days
        rows[pid] = dict(
            l=l, cur=cur, p7=p7, p30=p30,
            current_price=q(cur, 2, 12),
            price_per_sqft=q(cur / sq, 2, 8) if sq is not None and sq > 0 else None,
            price_change_7d=q(cur - p7, 2, 12), price_change_30d=q(cur - p30, 2, 12),
            price_volatility_30d=q(statistics.stdev(pcts), 4, 8) if len(pcts) >= 2 else None,
            views_last_24h=views(DAY), views_last_7d=views(7 * DAY), views_last_30d=views(30 * DAY),
            favorites_count=sum(1 for k, _ in kinds if k == "favorite"),
            contact_requests_count=sum(1 for k, _ in kinds if k == "contact"),
            days_on_market=days,
            listing_recency_score=q(Decimal(100.0 * 0.5 ** (days / 30.0)), 2, 5),
        )

    def groups(key):
        g = defaultdict(list)
        for r in rows.values():
            k = key(r["l"])
            if k is not None:
                g[k].append(r)
        return g

    def pct_rank(r, members):
        n = len(members)
        if n == 1:
            return Decimal(0)
        lower = sum(1 for m in members if m["cur"] < r["cur"])
        return Decimal(100) * lower / (n - 1)

    by_nb = groups(lambda l: l["neighborhood_id"])
    by_city = groups(lambda l: (nb_by_id[l["neighborhood_id"]]["state"], nb_by_id[l["neighborhood_id"]]["city"])
                     if l["neighborhood_id"] in nb_by_id else None)
    for r in rows.values():
        nb = r["l"]["neighborhood_id"]
        if nb is None:
            r.update(ratio=None, pct_nb=None)
        else:
            m = by_nb[nb]
            r.update(ratio=r["cur"] * len(m) / sum(x["cur"] for x in m), pct_nb=pct_rank(r, m))
        city = None
        if nb in nb_by_id:
            city = pct_rank(r, by_city[(nb_by_id[nb]["state"], nb_by_id[nb]["city"])])
        r.update(price_vs_neighborhood_avg=q(r["ratio"], 4, 8),
                 price_percentile_neighborhood=q(r["pct_nb"], 2, 5),
                 price_percentile_city=q(city, 2, 5), pct_city=city)

    hood = {}
    for n in neighborhoods:
        members = [r for r in rows.values() if r["l"]["neighborhood_id"] == n["id"]]
        curs = sorted(r["cur"] for r in members)
        k = len(curs)
        ratios = [r["cur"] / r["l"]["square_feet"] for r in members
                  if r["l"]["square_feet"] is not None and r["l"]["square_feet"] > 0]
        trend = {}
        for d in (7, 30):
            listed = [r for r in members if r["l"]["listing_date"] <= T - d * DAY]
            a = sum(r["cur"] for r in listed)
            b = sum(r["p7" if d == 7 else "p30"] for r in listed)
            trend[d] = (Decimal(100) * (a - b) / b) if listed and b != 0 else None
        hood[n["id"]] = dict(
            avg_price=q(sum(curs) / k, 2, 12) if k else None,
            median_price=q((curs[(k - 1) // 2] + curs[k // 2]) / 2, 2, 12) if k else None,
            price_per_sqft_avg=q(sum(ratios) / len(ratios), 2, 8) if ratios else None,
            total_active_listings=k,
            new_listings_7d=sum(1 for r in members if r["l"]["listing_date"] > T - 7 * DAY),
            total_views_7d=sum(r["views_last_7d"] for r in members),
            avg_days_on_market=q(Decimal(sum(r["days_on_market"] for r in members)) / k, 1, 5) if k else None,
            price_change_7d_pct=q(trend[7], 3, 6), price_change_30d_pct=q(trend[30], 3, 6),
            inventory_change_7d=None, _pct30=trend[30], _views=sum(r["views_last_7d"] for r in members), _n=k)

    rates = {i: Decimal(h["_views"]) / h["_n"] for i, h in hood.items() if h["_n"] > 0}
    top = max(rates.values()) if rates else None
    for r in rows.values():
        nb = r["l"]["neighborhood_id"]
        score = Decimal(100) * rates[nb] / top if nb in rates and top else Decimal(0)
        trend = hood[nb]["_pct30"] / 100 if nb in hood and hood[nb]["_pct30"] is not None else Decimal(0)
        e = r["views_last_7d"] + 3 * r["favorites_count"] + 5 * r["contact_requests_count"]
        demand = Decimal(100) * e / (e + 20)
        invest = None
        if r["pct_nb"] is not None:
            invest = (Decimal("0.4") * (100 - r["pct_nb"]) + Decimal("0.3") * demand
                      + Decimal("0.3") * min(max(50 + 500 * trend, Decimal(0)), Decimal(100)))
        r.update(neighborhood_activity_score=q(score, 2, 5), neighborhood_price_trend=q(trend, 4, 8),
                 demand_score=q(demand, 2, 5), investment_score=q(invest, 2, 5))
    return rows, hood
