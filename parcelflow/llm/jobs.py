"""Ready-to-run jobs over the corpus tables of a data folder: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from . import (chat, contamination, hard_negatives, hash_tree, lattice, line_runs, mixing, passages, repeated_runs, secret_scan, sharding,
               simhash, toxicity)
from .shared import materialized

SHARDS = [f"shard-{n:03d}" for n in range(256)]
# Shares of all words that a training mix should have.
TARGETS = {"good": 0.90, "poor": 0.08, "toxic": 0.02}
TOXIC_FROM = 0.7
# Text that one or two repeated lines must hold to be deleted. Short lines such as greetings or
# closing brackets recur in texts that have nothing else in common.
REPEATED_BYTES = 50


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training, to measure the classifier on it."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: toxicity of every document."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: groups of near-duplicate embeddings."""
    return lattice.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``: benchmark text in documents."""
    found = contamination.contaminated_words(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from quality and toxicity labels; rows without a label have no domain."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def domain_targets(model) -> list[float]:
    return [TARGETS[d] for d in mixing.domains_of(model)]


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, tokens, membership, rate, copies``: how often to use each document in training."""
    docs = read_table(spark, folder, "documents")
    model = mixing.train_domains(docs, labelled_domains(read_table(spark, folder, "labels")))
    members = materialized(mixing.with_membership(docs, model).select("doc_id", "tokens", "membership"))
    return mixing.with_copies(members, mixing.fit_rates(members, domain_targets(model)))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, text, n_lines, n_removed``: documents without lines seen before, unless these
    are few and short."""
    return line_runs.without_repeated_lines(read_table(spark, folder, "documents"), min_bytes=REPEATED_BYTES)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans``: secrets found by pattern and, in
    ``spans``, by structure as well."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def conversation_examples(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: conversations
    formatted as training examples, summed up from the formatted text."""
    return chat.summarize_examples(chat.format_examples(turns))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: text that repeats across documents."""
    found = passages.without_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed",
                        "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: groups of near-duplicate documents."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_proofs(docs: DataFrame, received: str = "text") -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: the place of each document in the
    hash tree of all, and whether its text in the column ``received`` is still the original one."""
    values = ["doc_id", "source", "lang", "n_chars"]
    found = hash_tree.proofs(docs, [*values, "text"], [*values, received])
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("steps", ""), 256).alias("proof_sha256"), "folded_root", "verified")


def anchor_negatives(vectors: DataFrame) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: hard negatives for
    every hundredth vector."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256``: runs of words that stand earlier in the corpus."""
    found = repeated_runs.without_repeated_runs(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
