"""Delete runs of lines that repeat earlier lines, found by winnowing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

LINES = 3
LAST = (1 << 63) - 1


def winnow(text: str | None, lines: int, min_bytes: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of lines that count, as ``(mark, run, start, end)``: the hash of the line that stands
    for the run, the one with the smallest hash, a hash of the whole run, and its place.

    These are all runs of ``lines`` lines and, unless ``min_bytes`` is None, shorter ones that hold so
    many bytes besides outer white space, and a whole text that is too short for either. Blank lines stand for a run only if
    it has no others."""
    parts = (text or "").encode().split(b"\n")
    sizes = np.fromiter((len(p.strip()) for p in parts), np.int64, len(parts))
    hashes = np.fromiter((xxhash.xxh64_intdigest(p) >> 1 if n else LAST for p, n in zip(parts, sizes.tolist())),
                         np.int64, len(parts))
    held = np.concatenate(([0], np.cumsum(sizes)))
    none = np.zeros(0, np.int64)
    found = [(none, none, none, none)]
    for n in range(lines if min_bytes is None else 1, min(lines, len(parts)) + 1):
        start, seed = np.arange(len(parts) - n + 1), 0
        if n < lines:
            start = start[held[n:] - held[:-n] >= max(min_bytes, 1)]
            if n == len(parts) and not len(start) and held[-1]:
                start, seed = np.zeros(1, np.int64), 1  # equals whole texts only
        mark, run = np.full(len(start), LAST), np.full(len(start), seed, np.uint64)
        for i in range(n):
            line = hashes[start + i]
            mark = np.minimum(mark, line)
            run = (run ^ line.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            run ^= run >> np.uint64(29)
        found.append((mark, run.view(np.int64), start, start + n))
    return tuple(np.concatenate(column) for column in zip(*found))


def _fingerprints(batches: Iterator[pa.RecordBatch], lines: int, min_bytes: int | None) -> Iterator[pa.RecordBatch]:
    """A row for each line that stands for runs of a text, with these runs."""
    for batch in batches:
        orders, marks, runs, ends = [], [], [], [0]
        for order, text in zip(batch.column("order").to_pylist(), batch.column("text").to_pylist()):
            mark, run, _, _ = winnow(text, lines, min_bytes)
            if len(mark):
                by_mark = np.argsort(mark)
                mark = mark[by_mark]
                cut = np.flatnonzero(np.concatenate(([True], mark[1:] != mark[:-1])))
                marks.append(mark[cut])
                runs.append(run[by_mark])
                orders += [order] * len(cut)
                ends += (ends[-1] + np.append(cut[1:], len(mark))).tolist()
        if orders:
            yield pa.RecordBatch.from_arrays(
                [pa.array(orders, pa.int64()), pa.array(np.concatenate(marks)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(runs)))],
                ["order", "mark", "runs"])


def _cut(batches: Iterator[pa.RecordBatch], lines: int, min_bytes: int | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, repeated in zip(batch.column("text").to_pylist(), batch.column("repeated")):
            _, run, start, end = winnow(text, lines, min_bytes)
            gone = np.ones(len(run), bool)
            gone[np.unique(run, return_index=True)[1]] = False
            if repeated.is_valid:
                gone |= np.isin(run, repeated.values.to_numpy())
            parts = text.split("\n") if text is not None else []
            kept = parts
            if gone.any():
                depth = np.zeros(len(parts) + 1, np.int64)
                np.add.at(depth, start[gone], 1)
                np.add.at(depth, end[gone], -1)
                kept = [p for p, d in zip(parts, np.cumsum(depth).tolist()) if not d]
            texts.append(None if text is None else "\n".join(kept))
            counts.append(len(parts))
            removed.append(len(parts) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            ["id", "text", "n_lines", "n_removed"])


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", lines: int = LINES,
                           min_bytes: int | None = None) -> DataFrame:
    """Delete every line in a run that also stands earlier: in a document with a smaller key, or
    further up in the same one.

    A run has ``lines`` or more lines. With ``min_bytes``, fewer lines are enough if they hold that
    many bytes of text, and texts too short for either are deleted if an earlier text is equal as a
    whole; with 0, every repeated line that isn't blank goes.

    Returns one row per document: ``key``, ``text`` (what is left, null if it was null), ``n_lines``
    and ``n_removed``. Rows without a key come after all others; they and rows that share a key are
    not compared with each other.

    Each run is represented by its line with the smallest hash, so overlapping runs mostly share one
    and equal runs always agree on it. Documents are joined on these lines;
    from a line that several documents have, the match is extended to the runs around it.
    Runs are compared by two 64-bit hashes.
    """
    source = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("order"), F.col(key).alias("id"),
                         F.col(text).alias("text"))
    marked = source.select("order", "text").mapInArrow(lambda b: _fingerprints(b, lines, min_bytes),
                                                       "order long, mark long, runs array<long>")
    shared = marked.groupBy("mark").agg(F.min("order").alias("low"), F.max("order").alias("high")).where("low < high")
    runs = marked.join(shared.select("mark"), "mark").select("order", "mark", F.explode("runs").alias("run"))
    owners = runs.groupBy("mark", "run").agg(F.min("order").alias("low"), F.max("order").alias("high")).where("low < high")
    repeated = (runs.join(owners, ["mark", "run"]).where("order > low")
                .groupBy("order").agg(F.collect_set("run").alias("repeated")))
    return (source.join(repeated, "order", "left").select("id", "text", "repeated")
            .mapInArrow(lambda b: _cut(b, lines, min_bytes), f"id {dict(docs.dtypes)[key]}, text string, n_lines long, n_removed long")
            .withColumnRenamed("id", key).withColumnRenamed("text", text))
