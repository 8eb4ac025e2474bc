"""From raw documents to a sharded training corpus, in stages that are stored one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelflow.llm import contamination, jobs, mixing, sharding, simhash, toxicity
from parcelflow.session import run_dir, stored
from parcelflow.sources.tables import read_table


# Share of clean documents that may be lost along with the toxic ones.
CLEAN_LOSS = 0.05


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject. It rejects from the score on that all but
    ``CLEAN_LOSS`` of the labelled clean documents stay below."""
    model = jobs.toxicity_model(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < model.cut(CLEAN_LOSS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return contamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that words are shared between domains as intended. Good
    documents are in demand and stay; poor and toxic ones are thinned out."""
    model = mixing.train_domains(docs, jobs.labelled_domains(read_table(spark, folder, "labels")))
    scored = stored(mixing.scored_rows(docs, model))
    return mixing.repeated(scored, mixing.fit_rates(scored, jobs.domain_targets(model)))


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return sharding.assign_shards(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixing", mix_domains),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder. Each result is written as Parquet under
    ``spark.checkpoint.dir`` and read again by the next stage."""
    docs, base = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{base}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
