"""Mix a corpus to target shares of domains when each document belongs to domains only in part."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

# Labelled documents that the classifier learns from, drawn by a hash of their key.
SAMPLE_ROWS = 20_000
FEATURES = 1 << 13
PASSES = 50


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def train_domains(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  domain: str = "domain", rows: int = SAMPLE_ROWS) -> PipelineModel | list[str]:
    """A classifier of domains from the table ``labels`` of ``(key, domain)``.

    Uses at most ``rows`` labelled keys. With fewer than two domains among them there is nothing to
    learn; the list of those domains is returned instead and can be used as the model.
    """
    chosen = (labels.where(F.col(domain).isNotNull()).groupBy(F.col(key).alias("_key"))
              .agg(F.max(domain).alias("_domain")).orderBy(F.xxhash64("_key")).limit(rows))
    sample = (docs.select(F.col(key).alias("_key"), _words(text).alias("_words"))
              .join(F.broadcast(chosen), "_key").select("_domain", "_words"))
    found = [r[0] for r in sample.select("_domain").distinct().limit(2).collect()]
    if len(found) < 2:
        return found
    return Pipeline(stages=[
        StringIndexer(inputCol="_domain", outputCol="_index", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=FEATURES),
        Normalizer(inputCol="_counts", outputCol="_features"),
        LogisticRegression(labelCol="_index", featuresCol="_features", probabilityCol="_chances",
                           family="multinomial", regParam=1e-4, maxIter=40),
    ]).fit(sample)


def domains_of(model: PipelineModel | list[str]) -> list[str]:
    return model.stages[0].labels if isinstance(model, PipelineModel) else model


def packed(rows: DataFrame) -> Column:
    """A whole row as one value, so that its columns can't clash with those that are added."""
    return F.struct(*[F.col(f"`{c}`") for c in rows.columns])


def with_membership(docs: DataFrame, model: PipelineModel | list[str], text: str = "text") -> DataFrame:
    """Add ``tokens`` (number of words) and ``membership``, the chance of each domain in the order
    of ``domains_of(model)``. Columns of these names are replaced."""
    kept = [F.col(f"_in.`{c}`") for c in docs.columns if c.lower() not in ("tokens", "membership")]
    split = docs.select(packed(docs).alias("_in"), _words(text).alias("_words"))
    tokens = F.size("_words").cast("long").alias("tokens")
    if not isinstance(model, PipelineModel):
        return split.select(*kept, tokens, F.array(*[F.lit(1.0) for _ in model]).cast("array<double>").alias("membership"))
    scored = PipelineModel(model.stages[1:]).transform(split)
    return scored.select(*kept, tokens, vector_to_array("_chances").alias("membership"))


def rate(prices: list[float]) -> Column:
    """The rate of a document: one, less the prices of the domains it belongs to, never below zero."""
    cost = sum((F.lit(float(p)) * F.get("membership", F.lit(k)) for k, p in enumerate(prices)), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.lit(1.0) - cost)


def fit_rates(members: DataFrame, targets: list[float]) -> list[float]:
    """Prices of domains for which the rates give every domain its target share of all tokens.

    ``members`` holds ``tokens`` and ``membership``; a domain's expected total is the sum of tokens
    times rate times membership. Of all nonnegative rates that meet the targets, these are the
    closest to one in least squares, weighted by tokens. Each pass sums totals over all documents,
    takes a gradient step scaled by how domains overlap, and projects the rates to zero or more.
    Only sums of the size of the domains reach the driver. Targets out of reach are met as nearly
    as a small ridge allows. An empty corpus gives prices of zero.
    """
    n = len(targets)
    prices, best, least = np.zeros(n), np.zeros(n), np.inf
    share = [F.get("membership", F.lit(k)) for k in range(n)]
    size = F.col("tokens").cast("double")
    for _ in range(PASSES if n > 1 else 0):
        now = rate(prices.tolist())
        open_size = F.when(now > 0, size).otherwise(0.0)
        sums = members.agg(F.sum(size), *[F.sum(size * now * p) for p in share],
                           *[F.sum(open_size * p * q) for p in share for q in share]).first()
        if not sums[0]:
            break
        totals, overlap = np.array(sums[1:n + 1]) / sums[0], np.array(sums[n + 1:]).reshape(n, n) / sums[0]
        missed = totals - np.array(targets) / sum(targets)
        if np.abs(missed).max() < least:
            best, least = prices, np.abs(missed).max()
        if least < 1e-6:
            break
        prices = prices + np.linalg.solve(overlap + 1e-6 * np.eye(n), missed)
    return best.tolist()


def with_copies(members: DataFrame, prices: list[float], key: str = "doc_id") -> DataFrame:
    """Add ``rate`` and ``copies``, how often to use a document: the rate rounded up or down by a
    hash of the key, so that copies match the rates on average and are the same in every run."""
    chance = F.pmod(F.xxhash64(F.lit("copies"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    found = members.withColumn("rate", rate(prices))
    return found.withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))


def scored_rows(docs: DataFrame, model: PipelineModel | list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row as ``(row, key, tokens, membership)``, with its columns packed into ``row``."""
    whole = docs.select(packed(docs).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    return with_membership(whole, model).drop("text")


def repeated(scored: DataFrame, prices: list[float]) -> DataFrame:
    """The rows of ``scored_rows``, each as often as its rate asks or left out, with their own columns."""
    copies = F.array_repeat(F.lit(0), F.col("copies"))
    return with_copies(scored, prices, "key").select("row", F.explode(copies)).select("row.*")


def mixed(docs: DataFrame, model: PipelineModel | list[str], prices: list[float], key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """``docs`` with every row repeated as often as its rate asks, or left out; same columns and values."""
    return repeated(scored_rows(docs, model, key, text), prices)
