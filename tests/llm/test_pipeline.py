"""The corpus pipeline on stored documents, and its stages on rows with repeated ids and clashing column names."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from parcelflow.llm import contamination, mixing, sharding, simhash
from parcelflow.sources.tables import read_table
from tests.support import folder

NAMES = ["tokens", "membership", "rate", "copies", "prediction", "_words", "_in", "row", "key", "_slot", "_shard", "_row", "_first", "_found",
         "_key", "_text", "fingerprint", "component_id", "slot", "_counts", "_features", "_chances", "rawPrediction"]


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def clashing(spark):
    """Made-up documents: one text under two ids, two texts under one id, and a value in every internal name."""
    texts = [(5, "a b c d e f g"), (7, "a b c d e f g"), (5, "other words stand here alone"), (2, "other words stand here alone"), (2, "one two three four")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    return docs.select("doc_id", "text", *[F.lit(555 + i).alias(n) for i, n in enumerate(NAMES)])


def test_one_copy_of_every_text_stays(clashing):
    kept = simhash.without_near_duplicates(clashing)
    assert sorted((r[0], r[1][0]) for r in kept.collect()) == [(2, "o"), (2, "o"), (5, "a")]
    assert set(rows_of(kept)) <= set(rows_of(clashing))


def test_only_contaminated_texts_go(spark, clashing):
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert rows_of(contamination.without_contaminated(clashing, items)) == rows_of(clashing.where("text not like 'a b%'"))


def test_mixing_and_sharding_keep_all_values(spark, clashing):
    labels = spark.createDataFrame([(5, "good"), (7, "poor"), (2, "good")], "doc_id long, domain string")
    for model in (["good"], mixing.train_domains(clashing, labels)):
        assert rows_of(mixing.mixed(clashing, model, [0.0] * len(mixing.domains_of(model)))) == rows_of(clashing)
    placed = sharding.assign_shards(clashing, ["a", "b"])
    assert rows_of(placed.drop("shard")) == rows_of(clashing)


def test_pipeline_drops_what_its_stages_reject(spark):
    data = folder("sf0.01")
    docs, labels = read_table(spark, data, "documents"), read_table(spark, data, "labels")
    out = corpus_pipeline.run(spark, data)
    assert out.columns == [*docs.columns, "shard"]
    assert out.select(docs.columns).distinct().join(docs, docs.columns, "left_semi").count() == out.select("doc_id").distinct().count()
    known = docs.join(labels, "doc_id").groupBy("toxic").agg(F.count("*").alias("n")).where("toxic is not null")
    left = out.select("doc_id").distinct().join(labels, "doc_id").groupBy("toxic").agg(F.count("*").alias("n")).where("toxic is not null")
    share = {r["toxic"]: r["n"] for r in left.collect()}
    total = {r["toxic"]: r["n"] for r in known.collect()}
    assert share.get(1, 0) / total[1] < 0.5 < share[0] / total[0]
    assert simhash.without_near_duplicates(out.dropDuplicates(["doc_id"])).count() == out.select("doc_id").distinct().count()
