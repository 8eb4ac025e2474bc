"""Price estimates beat the neighborhood's median and never look at a listing's own price."""

import math
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from parcelflow.operators.estimates import price_estimates
from parcelflow.plans import features
from tests.support import folder


def test_estimates_beat_the_median_of_the_neighborhood(spark):
    data = folder("sf0.1")
    got = {r["property_id"]: r for r in features.listing_price_estimates(spark, data).collect()}
    groups = defaultdict(list)
    listings = features.feature_set(spark, data, [features.DEFAULT_AS_OF]).priced.where("current > 0").collect()
    for x in listings:
        groups[x["neighborhood_id"]].append(float(x["current"]))
    assert len(listings) >= 500 and all(r["estimated_price"] > 0 for r in got.values())
    every = [p for group in groups.values() for p in group]
    own = baseline = 0
    for x in listings:
        price = float(x["current"])
        rest = list(groups[x["neighborhood_id"]])
        rest.remove(price)
        baseline += abs(math.log(statistics.median(rest or every) / price))
        own += abs(math.log(got[x["property_id"]]["estimated_price"] / price))
    assert own <= 0.95 * baseline


def test_own_price_has_no_part_in_an_estimate(spark):
    priced = features.feature_set(spark, folder("sf0.01"), [features.DEFAULT_AS_OF]).priced
    one = priced.where("current > 0").agg(F.min("property_id")).first()[0]
    changed = priced.withColumn("current", F.when(F.col("property_id") == one, F.col("current") * 50).otherwise(F.col("current")))
    for part in (lambda df: df, lambda df: df.where(F.col("property_id") <= F.lit(one[:6] + "~"))):
        before, after = ({r[0]: r[2] for r in price_estimates(part(df)).collect()} for df in (priced, changed))
        assert before[one] == after[one]
    alone = price_estimates(priced.where(F.col("property_id") == one)).collect()
    assert [r["estimated_price"] for r in alone] == [None]
    assert price_estimates(priced.limit(0)).count() == 0
