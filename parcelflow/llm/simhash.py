"""Near-duplicate documents by SimHash fingerprints, found through Golay-code hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from .golay import nearby_codewords
from .shared import components, materialized, meeting_groups, spanning_links

SEED = 42
MAX_BITS = 4
# Low bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Two out of three pieces of a segment.
PIECES = (0x3FFF, 0x3FFF80, 0x3FFFFF ^ 0x3F80)
# Fingerprints of one key that are compared at once.
BLOCK = 4096


def simhash(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer: a bit is 1 when it is set in over
    half of the shingle hashes. Texts without words give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    joined, count = b" ".join(words), len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())),
                         np.uint64, count)
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, count, 65536))
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column over runs of ``shingle`` words (A-Z lower-cased, split at white
    space); a shorter text is one run, a null or blank one gives 0."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, as ``(position, key)``, such that fingerprints up to four bits
    apart share a key.

    Either one of the three segments agrees exactly, or the four errors fall as 2, 1 and 1. Then two
    of the segments have a single error each: in one, the codewords near it absorb the error, and of
    the other, cut into three pieces, two pieces agree exactly.
    """
    parts = [(prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    at = np.arange(len(prints))
    rows, keys = [], []
    for s, part in enumerate(parts):
        rows.append(at)
        keys.append(part << 5 | s)
        near = nearby_codewords(part)
        alone = near[:, 0] == near[:, 1]
        other = parts[(s + 1) % 3]
        for piece, mask in enumerate(PIECES):
            for i in range(near.shape[1]):
                chosen = at[~alone] if i else at
                rows.append(chosen)
                keys.append(((other[chosen] & mask) << 12 | near[chosen, i]) << 5 | (8 + 3 * s + piece))
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        rows, keys = search_keys(prints.view(np.uint64))
        nodes = batch.column("node").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes[rows]), pa.array(prints[rows])],
                                         ["key", "node", "fingerprint"])


def _linked(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("members")
        rows = members.flatten()
        nodes = rows.field("node").to_numpy(zero_copy_only=False)
        prints = rows.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
        offsets = members.offsets.to_numpy()
        a, b = spanning_links(offsets - offsets[0],
                              lambda i, j: np.bitwise_count(prints[i] ^ prints[j]) <= max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])


def fingerprint_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``(node, fingerprint)`` lying within
    ``max_bits`` bits of each other, directly or through others."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    keyed = classes.mapInArrow(_keyed, "key long, node long, fingerprint long")
    groups = (meeting_groups(keyed, ["key"], "node", BLOCK).groupBy("key", "first", "second")
              .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members")).select("members"))
    return groups.mapInArrow(lambda batches: _linked(batches, max_bits), "a long, b long").distinct()


def _grouped(docs: DataFrame, key: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """Rows ``(_key, _text, fingerprint, group, component_id)``, where ``_text`` is a hash of the text and
    ``group`` tells groups apart even if rows repeat a key.

    All tables here grow with the documents, so they are joined by shuffles; broadcasting them would fill
    the driver's memory."""
    marked = materialized(docs.select(F.col(key).cast("long").alias("_key"), F.xxhash64(text).alias("_text"),
                                      fingerprint(F.col(text), shingle).alias("fingerprint")))
    classes = marked.groupBy("fingerprint").agg(F.min("_key").alias("low")).withColumn("node", F.col("fingerprint"))
    groups = components(fingerprint_links(classes, max_bits))
    named = classes.hint("merge").join(groups, "node", "left").select("fingerprint", "low", F.coalesce("component", "node").alias("group"))
    lowest = named.groupBy("group").agg(F.min("low").alias("component_id"))
    return marked.hint("merge").join(named.hint("merge").join(lowest, "group").drop("low"), "fingerprint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by up to ``max_bits`` differing bits.

    Returns one row per document: ``key``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``key`` that links reach, itself included. Equal fingerprints are reduced to one
    representative before any comparison, so thousands of copies cost one row. Null, empty and
    blank texts have fingerprint 0 and are linked like any other. Rows without a key follow their
    fingerprint but never name a group; one made of such rows alone has a null ``component_id``.
    """
    return _grouped(docs, key, text, shingle, max_bits).select(F.col("_key").alias(key), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest key.

    All columns stay. Of rows that share key and text one stays; of different texts under one key, each
    counts as a document of its own. Rows without a key all stay.
    """
    row = F.struct(F.col("_key").alias("id"), F.col("_text").alias("text"))
    first = (_grouped(docs, key, text, shingle, max_bits).where("_key is not null")
             .groupBy("group").agg(F.min(row).alias("_first")).select("_first"))
    own = F.struct(docs[key].cast("long").alias("id"), F.xxhash64(docs[text]).alias("text"))
    kept = docs.hint("merge").join(first, own == first["_first"], "left_semi").dropDuplicates([key, text])
    return kept.union(docs.where(F.col(key).isNull()))
