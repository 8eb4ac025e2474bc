"""Remove runs of words that stand earlier in the corpus, found through fixed blocks.

Every document is cut into blocks of ten words that don't overlap, and these are indexed. Any run of
twenty words contains a whole block of the document it is compared with, so wherever a later text
repeats such a run, one of its rolling ten-word windows hits the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..session import stored
from .word_runs import parts, scattered

WORDS = 20
LAST = (1 << 63) - 1


def _surrounded(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Every hit with a hash of the words around it: of all that runs of ``words`` words can take in if the
    block that was hit is the first whole block in them."""
    size = words // 2
    for batch in batches:
        for start, part in parts(batch.column("text").to_pylist()):
            rows = batch.slice(start, len(part.counts))
            at, block = part.blocks(size)
            own = np.uint64(1) + part.text[at].astype(np.uint64)
            keys = np.sort(scattered(own) ^ block)
            hits = rows.column("hits")
            owner = np.repeat(np.arange(1, len(hits) + 1, dtype=np.uint64), hits.value_lengths().fill_null(0).to_numpy())
            shared = np.concatenate([keys[1:][keys[1:] == keys[:-1]], scattered(owner) ^ hits.flatten().to_numpy().view(np.uint64)])
            hit = np.isin(scattered(own) ^ block, shared)
            at, block = at[hit], block[hit]
            text = part.text[at]
            low, high = part.bounds[text], part.bounds[text + 1]
            first, end = np.maximum(at - size + 1, low), np.minimum(at + words, high)
            long = end - first >= words
            at, block, text, low, first, end = (x[long] for x in (at, block, text, low, first, end))
            run = scattered(part.runs(first, end) + (at - first).astype(np.uint64))
            row = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.view(np.int64)), pa.array(run.view(np.int64)), rows.column("order").take(row), rows.column("tag").take(row),
                 pa.array(first - low << 32 | end - low)], ["block", "run", "order", "tag", "place"])


def _hashed(batches: Iterator[pa.RecordBatch], size: int, apart: bool) -> Iterator[pa.RecordBatch]:
    """The blocks of ``size`` words of each text: all, or those that follow each other without overlap."""
    for batch in batches:
        for start, part in parts(batch.column("text").to_pylist()):
            rows = batch.slice(start, len(part.counts))
            at, block = part.blocks(size)
            if apart:
                chosen = (at - part.bounds[part.text[at]]) % size == 0
            else:  # in monotonous text every block equals the one before
                chosen = np.concatenate([[True], (block[1:] != block[:-1]) | (part.text[at[1:]] != part.text[at[:-1]])])[:len(at)]
            row = pa.array(part.text[at[chosen]])
            yield pa.RecordBatch.from_arrays([pa.array(block[chosen].view(np.int64)), rows.column("order").take(row), rows.column("tag").take(row)],
                                             ["block", "order", "tag"])


def _windows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Every window of ``words`` words in some stretches of a text, with a hash of 128 bits."""
    for batch in batches:
        for start, part in parts(batch.column("text").to_pylist()):
            rows = batch.slice(start, len(part.counts))
            places = rows.column("places").flatten().to_numpy()
            low = np.repeat(part.bounds[:-1], rows.column("places").value_lengths().to_numpy())
            first, count = (places >> 32) + low, (places & 0xFFFFFFFF) - (places >> 32) - words + 1
            at = np.unique(np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum()))
            text = part.text[at]
            row, at_text = pa.array(text), at - part.bounds[text]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(part.runs(at, at + words, other).view(np.int64)) for other in (False, True)), rows.column("order").take(row),
                 rows.column("tag").take(row), pa.array(at_text << 32 | at_text + words)], ["run", "check", "order", "tag", "place"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts, removed = [], [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places")):
            words = (text or b"").split()
            change = np.zeros(len(words) + 1, np.int64)
            if places.is_valid:
                found = places.values.to_numpy()
                np.add.at(change, found >> 32, 1)
                np.add.at(change, found & 0xFFFFFFFF, -1)
            stays = np.cumsum(change[:-1]) == 0
            kept.append(b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays).tolist()]))
            counts.append(len(words))
            removed.append(len(words) - int(stays.sum()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                         ["id", "kept", "n_words", "n_removed"])


def _place() -> Column:
    return F.struct("order", "tag", "place")


def _first(found: DataFrame, keys: list[str]) -> DataFrame:
    """The first place of each run."""
    return found.groupBy(*keys).agg(F.min(_place()).alias("first"))


def _later(found: DataFrame, first: DataFrame, keys: list[str]) -> DataFrame:
    """All places of runs but the first, gathered for each text."""
    return (found.join(first, keys).where(_place() > F.col("first")).groupBy("order", "tag")
            .agg(F.collect_set("place").alias("places")))


def without_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """Remove every word covered by a run of ``words`` words that also starts earlier: in a document with
    a smaller key, or further up in the same one.

    Returns one row per row: ``key``, ``kept`` (the remaining words, joined by single spaces), ``n_words`` and
    ``n_removed``. Words are what white space separates, compared as they are. Texts are judged as they came
    in. Null and blank texts have no words. Rows without a key come last; rows that share a key are told
    apart and ordered by a hash of their text, and wholly equal rows get equal results.

    Hits on the index are extended in both directions. Most repeats go on beyond the surroundings of a
    block, so these are first compared as a whole; only where one block has different surroundings are
    its windows compared one by one. What is found merges into the longest possible repeats. Places are
    reduced to the first for each run before they are joined, so very common runs never form pairs.
    """
    if words < 4 or words % 2:
        raise ValueError("words must be even and at least 4, so that every run contains a whole block of half its length")
    size = words // 2
    kind = dict(docs.dtypes)[key]
    source = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("order"), F.hash(text).alias("tag"),
                         F.col(text).cast("binary").alias("text"))

    def hashed(apart: bool) -> DataFrame:
        return source.mapInArrow(lambda b: _hashed(b, size, apart), "block long, order long, tag int")

    # Tables that are stored first are joined as they are, so Spark can split very common blocks over tasks.
    index = stored(hashed(True).groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.min("order").alias("_order"), F.min("tag").alias("_tag")))
    me, indexed = F.struct("order", "tag"), F.struct(F.col("_order").alias("order"), F.col("_tag").alias("tag"))
    # A block that is indexed once tells its document of the hit; the others meet the index themselves.
    hits = stored(hashed(False).join(index, "block").where((F.col("n") > 1) | (me != indexed))
                  .select("block", F.explode(F.when(F.col("n") > 1, F.array(me)).otherwise(F.array(me, indexed))).alias("d"))
                  .groupBy("d.order", "d.tag").agg(F.collect_set("block").alias("hits")))
    around = stored(source.join(hits, ["order", "tag"], "left")
                    .mapInArrow(lambda b: _surrounded(b, words), "block long, run long, order long, tag int, place long"))
    first = stored(_first(around, ["block", "run"]))
    whole = stored(_later(around, first, ["block", "run"]))
    mixed = first.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("block")
    edges = first.join(mixed, "block").groupBy("first.order", "first.tag").agg(F.collect_set("first.place").alias("places"))
    windows = source.join(edges, ["order", "tag"]).mapInArrow(lambda b: _windows(b, words), "run long, check long, order long, tag int, place long")
    single = _later(windows, _first(windows, ["run", "check"]), ["run", "check"])
    places = whole.union(single).groupBy("order", "tag").agg(F.flatten(F.collect_list("places")).alias("places"))
    return (source.join(places, ["order", "tag"], "left")
            .select(F.nullif("order", F.lit(LAST)).cast(kind).alias("id"), "text", "places")
            .mapInArrow(_cut, f"id {kind}, kept string, n_words long, n_removed long")
            .withColumnRenamed("id", key))
