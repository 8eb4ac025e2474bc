"""Remove passages that repeat across documents, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from .suffixes import leading_words, share_prefix, suffix_array

LENGTH = 50
# Bytes per hash; a passage is filed under the smallest hash in it.
GRAM = 20
# Bytes of text whose suffixes are sorted at once.
BLOCK = 1_500_000
# Snippets whose ranges are worked out at once.
ROWS = 200_000
# Documents in a file that one task sorts, about a block of text. Larger files are spread over tasks.
CROWD = 15_000
LAST = (1 << 63) - 1


def filed_windows(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``length``-byte strings of a text that share their smallest ``GRAM``-byte hash, as
    ``(hash, first start, last start)``. Equal strings have equal hashes wherever they stand."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none
    grams, size = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1
    multiplier = 0x9E3779B97F4A7C15

    def joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        count = len(right) - shift
        factor = np.uint64(pow(multiplier, shift, 1 << 64))
        mixed = left[:count] * factor + right[shift:]
        return mixed ^ mixed >> np.uint64(31)

    while size * 2 <= GRAM:
        grams, size = joined(grams, grams, size), size * 2
    if size < GRAM:
        grams = joined(grams, grams, GRAM - size)
    span, covered = length - GRAM + 1, 1
    while covered * 2 <= span:
        grams, covered = np.minimum(grams[:-covered], grams[covered:]), covered * 2
    if covered < span:
        grams = np.minimum(grams[:covered - span], grams[span - covered:])
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first].view(np.int64), first, np.append(first[1:], len(grams)) - 1


def _files(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order = batch.column("order").to_numpy()
        found = [np.unique(filed_windows(t or b"", length)[0]) for t in batch.column("text").to_pylist()]
        counts = [len(f) for f in found]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found or [order])), pa.array(np.repeat(order, counts))],
                                         ["file", "order"])


def _snippets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each run of strings in the asked files. Runs in periodic text can be long; they are
    cut so that all strings of a snippet overlap."""
    span = length - GRAM + 1
    for batch in batches:
        files, orders, tags, starts, texts = [], [], [], [], []
        for order, tag, text, shared in zip(*(batch.column(c).to_pylist() for c in ("order", "tag", "text")),
                                            batch.column("files")):
            file, first, last = filed_windows(text or b"", length)
            hit = np.isin(file, shared.values.to_numpy())
            file, first, last = file[hit], first[hit], last[hit]
            pieces = (last - first) // span + 1
            if (pieces > 1).any():
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                file, last = np.repeat(file, pieces), np.repeat(last, pieces)
                first = np.repeat(first, pieces) + piece * span
                last = np.minimum(last, first + span - 1)
            files.append(file)
            starts.append(first)
            orders += [order] * len(file)
            tags += [tag] * len(file)
            texts += [text[a:b + length] for a, b in zip(first.tolist(), last.tolist())]
        if texts:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(files)), pa.array(orders, pa.int64()), pa.array(tags, pa.int64()),
                 pa.array(np.concatenate(starts).astype(np.int32)), pa.array(texts, pa.binary())],
                ["file", "order", "tag", "start", "text"])


def first_owners(snippets: list[bytes], orders: np.ndarray, length: int) -> list[np.ndarray]:
    """For each snippet, the smallest order among snippets that hold the ``length``-byte string at
    each of its starts. ``orders`` gives the smallest order of each snippet."""
    sizes = np.array([len(s) for s in snippets])
    text = np.frombuffer(b"".join(snippets), np.uint8)
    words = leading_words(text)
    ends = np.cumsum(sizes)
    snippet = np.repeat(np.arange(len(snippets)), sizes)
    inside = np.arange(len(text)) + length <= ends[snippet]
    ranked = suffix_array(text, words, length)
    ranked = ranked[inside[ranked]]
    new = np.concatenate(([True], ~share_prefix(ranked[:-1], ranked[1:], words, length)))
    owner = np.zeros(len(text), np.int64)
    lowest = np.minimum.reduceat(orders[snippet[ranked]], np.flatnonzero(new))
    owner[ranked] = lowest[np.cumsum(new) - 1]
    return [owner[end - size:end - length + 1] for end, size in zip(ends.tolist(), sizes.tolist())]


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Removed ranges of snippets that arrive sorted by file and order.

    Snippets are handled in blocks that end between files. A file with very many snippets is worked
    off in parts: of those seen, the distinct texts with their smallest order are kept, and since
    orders ascend, later snippets can't change ranges already found.
    """
    known: dict[bytes, int] = {}
    rows: list[tuple[int, int, int, bytes]] = []
    size, last = 0, None

    def flush() -> pa.RecordBatch:
        distinct = list(known)
        runs = {}
        for text, owner in zip(distinct, first_owners(distinct, np.fromiter(known.values(), np.int64, len(known)), length)):
            if owner.min() == owner.max():
                runs[text] = [(int(owner[0]), 0, len(text))]
                continue
            cut = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            runs[text] = list(zip(owner[cut].tolist(), cut.tolist(), (np.append(cut[1:], len(owner)) - 1 + length).tolist()))
        found = [(order, tag, start + a << 32 | start + b) for order, tag, start, text in rows
                 for owner, a, b in runs[text] if owner < order]
        rows.clear()
        columns = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["order", "tag", "range"])

    for batch in batches:
        for file, order, tag, start, text in zip(*(c.to_pylist() for c in batch.columns)):
            if file != last and size > BLOCK:
                yield flush()
                known, size = {}, 0
            elif len(rows) == ROWS:
                yield flush()
            if text not in known:
                known[text] = order
                size += len(text)
            rows.append((order, tag, start, text))
            last = file
    if rows:
        yield flush()


def _spread_repeats(snippets: DataFrame, length: int) -> DataFrame:
    """Removed ranges of snippets in files too large for one task, as ``(order, tag, range)``.

    Distinct snippets are taken apart into their strings, and each string is grouped by itself to find
    its smallest order. All strings of a snippet overlap, so those that repeat cover one range.
    """
    texts = snippets.groupBy("text").agg(F.min("order").alias("low"), F.max("order").alias("high"))
    strings = texts.select("text", "low", "high", F.posexplode(F.expr(
        f"transform(sequence(1, octet_length(text) - {length - 1}), i -> substring(text, i, {length}))")).alias("at", "string"))
    owners = strings.groupBy("string").agg(F.min("low").alias("owner"), F.max("high").alias("latest")).where("owner < latest")
    owned = (strings.join(owners.select("string", "owner"), "string").where("owner < high")
             .groupBy("text").agg(F.collect_list(F.struct("at", "owner")).alias("owned")))
    hits = F.filter("owned", lambda o: o["owner"] < F.col("order"))["at"]
    return (snippets.join(owned, "text").select("order", "tag", F.col("start").cast("long").alias("start"), hits.alias("hits"))
            .where("size(hits) > 0")
            .select("order", "tag", F.shiftleft(F.col("start") + F.array_min("hits"), 32)
                    .bitwiseOR(F.col("start") + F.array_max("hits") + length).alias("range")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges")):
            text = text or b""
            runs: list[list[int]] = []
            for packed in np.sort(ranges.values.to_numpy()).tolist() if ranges.is_valid else []:
                start, end = packed >> 32, packed & 0xFFFFFFFF
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([start, end])
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(len(text) - len(kept[-1]))
            spans.append(len(runs))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["id", "kept", "n_removed", "n_spans"])


def _later_copies(source: DataFrame, length: int) -> DataFrame:
    """Documents whose whole text also belongs to a smaller order, as ``(order, tag, range)`` with the
    range of the whole text. Texts are compared by two hashes and their size."""
    marks = source.select("order", F.xxhash64("text").alias("tag"), F.hash("text").alias("check"),
                          F.octet_length("text").cast("long").alias("range")).where(F.col("range") >= length)
    first = marks.groupBy("tag", "check", "range").agg(F.min("order").alias("low"))
    return marks.join(first, ["tag", "check", "range"]).where("order > low").select("order", "tag", "range")


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                              length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with
    a smaller key.

    Returns one row per document: ``key``, ``kept`` (the remaining bytes of the UTF-8 text, which may
    split a character), ``n_removed`` and ``n_spans`` (runs of removed bytes). Texts are judged as
    they came in. Null texts are empty; rows without a key come after all others and, like rows that
    share a key, don't count as repeats of each other.

    Copies of whole texts are found first and take no part in the rest. Every other string is filed
    under its smallest hash. Files seen in one document only are dropped.
    Those left are sorted by suffix, where equal strings are neighbours. The strings of a file that
    very many documents share are grouped one by one instead, so that no task has to hold it.
    """
    # All joins of the texts below read exactly these columns, so Spark shuffles them only once.
    source = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("order"),
                         F.col(text).cast("binary").alias("text"))
    kind = dict(docs.dtypes)[key]
    copies = _later_copies(source, length)
    copied = copies.groupBy("order").agg(F.collect_set("tag").alias("copied"))
    fresh = (source.join(copied, "order", "left")
             .where(~F.coalesce(F.array_contains("copied", F.xxhash64("text")), F.lit(False))).select("order", "text"))
    everyone = Window.partitionBy("file")
    filed = (fresh.mapInArrow(lambda b: _files(b, length), "file long, order long")
             .select("file", "order", F.min("order").over(everyone).alias("low"), F.max("order").over(everyone).alias("high"),
                     F.count(F.lit(1)).over(everyone).alias("n"))
             .where("low < high"))

    def snippets(files: DataFrame) -> DataFrame:
        shared = files.select("order", "file").repartition("order").groupBy("order").agg(F.collect_list("file").alias("files"))
        return (fresh.join(shared, "order").select("order", F.xxhash64("text").alias("tag"), "text", "files")
                .mapInArrow(lambda b: _snippets(b, length), "file long, order long, tag long, start int, text binary"))

    small = snippets(filed.where(F.col("n") <= CROWD)).repartition("file").sortWithinPartitions("file", "order")
    large = snippets(filed.where(F.col("n") > CROWD)).select("order", "tag", "start", "text")
    ranges = (small.mapInArrow(lambda b: _repeats(b, length), "order long, tag long, range long")
              .union(_spread_repeats(large, length)).union(copies).repartition("order").groupBy("order", "tag").agg(F.collect_list("range").alias("ranges"))
              .groupBy("order").agg(F.map_from_entries(F.collect_list(F.struct("tag", "ranges"))).alias("by_text")))
    return (source.join(ranges, "order", "left")
            .select(F.nullif("order", F.lit(LAST)).cast(kind).alias("id"), "text",
                    F.try_element_at("by_text", F.xxhash64("text")).alias("ranges"))
            .mapInArrow(_cut, f"id {kind}, kept binary, n_removed long, n_spans long")
            .withColumnRenamed("id", key))
