"""What listings should cost, judged by the prices of others."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

FOLDS = 5
# Fewer examples than this give no regression but their geometric mean.
LEAST_EXAMPLES = 100
GROUPS = ("neighborhood_id", "property_type_id")
NUMBERS = ("square_feet", "lot_size_sqft", "bedrooms", "bathrooms", "year_built")
# Natural logarithms of the lowest and highest estimate.
RANGE = (-4.6, 30.0)


def _described(priced: DataFrame) -> DataFrame:
    """Attributes as numbers: areas by their logarithm, and for each number whether it is known."""
    columns = []
    for name in NUMBERS:
        x = F.col(name).cast("double")
        usable = x > 0
        columns += [F.when(usable, F.log(x) if "feet" in name or "sqft" in name else x / 1000 if name == "year_built" else x).otherwise(0.0).alias(name),
                    F.coalesce(usable, F.lit(False)).cast("double").alias(f"{name}_known")]
    price = F.col("current").cast("double")
    return priced.select("property_id", F.col("current").cast("decimal(12,2)").alias("current_price"), F.when(price > 0, F.log(price)).alias("label"),
                         *[F.coalesce(F.col(g).cast("string"), F.lit("none")).alias(g) for g in GROUPS], *columns,
                         F.pmod(F.xxhash64("property_id"), F.lit(FOLDS)).alias("fold"))


def price_estimates(priced: DataFrame) -> DataFrame:
    """``property_id, current_price, estimated_price`` for listings with their ``current`` price.

    The listings are dealt into folds by a hash of their id. Each fold is estimated by a regression of the
    logarithm of the price on area, rooms, age, neighborhood and type, fitted to the other folds, so no price
    has a part in its own estimate. With too few examples the geometric mean of all other prices is taken;
    null if there are none.
    """
    rows = _described(priced).checkpoint()
    known = {r["fold"]: r["n"] for r in rows.where("label is not null").groupBy("fold").agg(F.count("*").alias("n")).collect()}  # a row per fold
    total, count = rows.agg(F.sum("label"), F.count("label")).first()
    others = (F.lit(total) - F.coalesce("label", F.lit(0.0))) / F.nullif(F.lit(count) - F.col("label").isNotNull().cast("int"), F.lit(0))
    inputs = [f"{g}_set" for g in GROUPS] + [c for name in NUMBERS for c in (name, f"{name}_known")]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(GROUPS), outputCols=[f"{g}_at" for g in GROUPS], handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"{g}_at" for g in GROUPS], outputCols=[f"{g}_set" for g in GROUPS], handleInvalid="keep"),
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LinearRegression(regParam=1e-4, solver="normal")])
    found = None
    for fold in range(FOLDS):
        own = rows.where(F.col("fold") == fold)
        if sum(known.values()) - known.get(fold, 0) < LEAST_EXAMPLES:
            part = own.withColumn("prediction", others)
        else:
            part = model.fit(rows.where((F.col("fold") != fold) & F.col("label").isNotNull())).transform(own)
        part = part.select("property_id", "current_price", F.exp(F.greatest(F.least("prediction", F.lit(RANGE[1])), F.lit(RANGE[0]))).alias("e"), "prediction")
        found = part if found is None else found.union(part)
    # Sums of fractions differ in their last digits from run to run; whole cents don't.
    return found.select("property_id", "current_price", F.when(F.col("prediction").isNotNull(), F.round("e", 2)).alias("estimated_price"))
