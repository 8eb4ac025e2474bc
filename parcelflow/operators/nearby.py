"""The nearest neighbours of points on the globe, exactly and without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

EARTH_RADIUS_M = 6_371_000
# Cells are cubes around the unit sphere, so neither the date line nor the poles are special. Edges halve from
# level to level, from 2 (one cell reaches across the whole sphere) to some 100 metres.
LEVELS = 18


def _cell(level: Column, x: str) -> Column:
    return F.floor(F.col(x) * F.pow(F.lit(2.0), level - 1)).cast("int")


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between points in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    part = (F.pow(F.sin((b - a) / 2), F.lit(2)) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), F.lit(2)))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def nearest(points: DataFrame, group: str, key: str, k: int, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """For each point the ``k`` nearest others of its ``group``: ``(key, rank, neighbour, distance_m)``.

    Distances are rounded to whole metres; ties go to the smaller key. Points without a group or place
    have no neighbours.

    Work is done for places, not points: of all points at one place only the ``k + 1`` smallest keys can be
    anyone's neighbours. Each place looks for the smallest cell around it that holds ``k + 1`` of these. Its
    neighbours can't be further away than that cell's diagonal, so they lie in the 27 cells around it that are
    twice as large. A point is looked up by a bounded number of places on each level.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    used = (points.select(F.col(group).alias("grp"), F.col(key).alias("key"), F.col(latitude).cast("double").alias("lat"),
                          F.col(longitude).cast("double").alias("lon")).dropna()
            .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))
    place = ["grp", "lat", "lon"]
    first = Window.partitionBy(*place).orderBy("key")
    few = used.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).drop("n")

    cell = ["grp", "level", "cx", "cy", "cz"]
    every = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    filed = (few.select("*", every).withColumns({f"c{a}": _cell(F.col("level"), a) for a in "xyz"}))
    full = filed.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k).select(*cell)
    smallest = F.coalesce(F.max(F.when(F.col("full"), F.col("level"))), F.lit(0))
    places = (filed.select(*place, "x", "y", "z", *cell[1:]).distinct().join(full.withColumn("full", F.lit(True)), cell, "left")
              .groupBy(*place, "x", "y", "z").agg(F.greatest(smallest - 1, F.lit(0)).alias("level"),
                                                  F.when(smallest > 0, F.pow(F.lit(2.0), 1 - smallest) * 1.7321 + 1e-6).otherwise(3.0).alias("reach")))
    for a in "xyz":
        own = _cell(F.col("level"), a)
        places = places.withColumn(f"c{a}", F.explode(F.array(own - 1, own, own + 1)))
    straight = sum((F.pow(F.col(a) - F.col(f"_{a}"), F.lit(2)) for a in "xyz"), F.lit(0.0))
    found = (places.withColumnsRenamed({c: f"_{c}" for c in ("lat", "lon", "x", "y", "z")})
             .join(filed.select(*cell, "key", "lat", "lon", "x", "y", "z"), cell).where(straight <= F.col("reach") * F.col("reach"))
             .select("grp", "_lat", "_lon", F.col("key").alias("neighbour"),
                     F.round(distance_m(F.col("_lat"), F.col("_lon"), F.col("lat"), F.col("lon"))).cast("long").alias("distance_m")))
    closest = Window.partitionBy("grp", "_lat", "_lon").orderBy("distance_m", "neighbour")
    best = (found.withColumn("n", F.row_number().over(closest)).where(F.col("n") <= k + 1)
            .groupBy("grp", F.col("_lat").alias("lat"), F.col("_lon").alias("lon"))
            .agg(F.sort_array(F.collect_list(F.struct("distance_m", "neighbour"))).alias("near")))
    others = F.slice(F.filter("near", lambda p: p["neighbour"] != F.col("key")), 1, k)
    return (used.select(*place, "key").join(best, place).select("key", F.posexplode(others).alias("n", "p"))
            .select(F.col("key").alias(key), (F.col("n") + 1).cast("int").alias("rank"), "p.neighbour", "p.distance_m"))


def comparable_listings(listings: DataFrame, prices: DataFrame, k: int = 5) -> DataFrame:
    """For each listing the ``k`` nearest others of its property type, with their prices. ``prices`` holds
    ``property_id, current_price, price_per_sqft``."""
    near = nearest(listings, "property_type_id", "property_id", k).withColumnRenamed("neighbour", "comparable_id")
    return (near.join(prices.select(F.col("property_id").alias("comparable_id"), "current_price", "price_per_sqft"), "comparable_id")
            .select("property_id", "rank", "comparable_id", "distance_m", "current_price", "price_per_sqft"))
