"""Find passages of benchmark items in documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from .shared import materialized, row_key

# Words are runs of ASCII letters and digits and of any characters beyond ASCII. On lower-cased
# UTF-8 these are the bytes 0-9, a-z and 80-FF.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SPLIT = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Size of the filter of shingle hashes, whatever the size of the benchmark: 2^24 bits, 2 MB.
FILTER_BITS = 24


def words(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SPLIT)
    return F.filter(parts, lambda w: w != "")


def item_windows(items: DataFrame, key: str, text: str, window: int, shingle: int) -> DataFrame:
    """Distinct windows of the items as ``(window, size, span, items)``: ``size`` words joined by
    spaces, cut into shingles of ``span`` words. An item shorter than a window is one window."""
    split = items.select(F.col(key).cast("string").alias("item"), words(F.col(text)).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return (split.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("w"))
            .groupBy(F.array_join("w", " ").alias("window"), F.size("w").alias("size"))
            .agg(F.collect_set("item").alias("items"))
            .withColumn("span", F.least("size", F.lit(shingle))))


def window_shingles(windows: DataFrame) -> DataFrame:
    """The shingles of each window with their offsets: ``(window, size, span, shingle, offset)``."""
    w = F.split("window", " ")
    return windows.select("window", "size", "span", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.col("size") - F.col("span") + 1),
        lambda i: F.array_join(F.slice(w, i, F.col("span")), " "))).alias("offset", "shingle"))


def _slots(shingles: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(s) for s in shingles), np.uint64, len(shingles)) >> np.uint64(64 - FILTER_BITS)


def shingle_filter(shingles: DataFrame) -> np.ndarray:
    """One bit for each hash value of the shingles, of fixed size. It lets through every shingle of
    the items and few others; the joins that follow are exact."""
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _slots([s.encode() for s in batch.column("shingle").to_pylist()]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((slots >> 5).astype(np.int32)), pa.array(1 << (slots & 31))], ["part", "bits"])

    parts = (shingles.select("shingle").distinct().mapInArrow(marks, "part int, bits long")
             .groupBy("part").agg(F.bit_or("bits").alias("bits")))
    found = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    for part, bits in parts.collect():  # at most 2^19 rows
        found[part] = bits
    return found.view(np.uint8)


def _runs(text: bytes | None, spans: list[int], known: np.ndarray) -> tuple[int, list[dict]]:
    """Number of words, and the runs of words covered by shingles that pass the filter."""
    found = WORD.findall((text or b"").lower())
    if not found:
        return 0, []
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    joined, change = b" ".join(found), np.zeros(len(found) + 1, np.int64)
    for span in spans:
        hits = np.flatnonzero(known[_slots([joined[a:b] for a, b in zip(starts, ends[span - 1:].tolist())])])
        np.add.at(change, hits, 1)
        np.add.at(change, hits + span, -1)
    covered = np.diff(np.concatenate(([0], np.cumsum(change[:-1]) > 0, [0])).astype(np.int8))
    return len(found), [{"start": a, "words": joined[starts[a]:ends[b - 1]].decode()}
                        for a, b in zip(np.flatnonzero(covered == 1).tolist(), np.flatnonzero(covered == -1).tolist())]


def _scanned_rows(docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str, window: int,
                  shingle: int) -> DataFrame:
    """``contaminated_words`` with ``_row``, the identity of a row, in place of its key."""
    windows = materialized(item_windows(items, item_key, item_text, window, shingle))
    shingles = window_shingles(windows)
    spans = [r["span"] for r in windows.select("span").distinct().collect()]  # at most ``shingle`` values
    known = docs.sparkSession.sparkContext.broadcast(shingle_filter(shingles))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(known.value, bitorder="little")
        for batch in batches:
            scanned = [_runs(t, spans, bits) for t in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array([n for n, _ in scanned], pa.int64()),
                 pa.array([runs for _, runs in scanned], pa.list_(pa.struct([("start", pa.int32()), ("words", pa.string())])))],
                ["_row", "n_words", "runs"])

    kind = dict(docs.dtypes)[key]
    scanned = materialized(docs.select(row_key(key, text).alias("_row"), F.col(text).cast("binary").alias("_text"))
                           .mapInArrow(scan, f"_row struct<id: {kind}, text: bigint>, n_words long, runs array<struct<start: int, words: string>>"))

    # Every shingle place in the runs, with the words around it that a window could take up.
    run = scanned.select("_row", F.explode("runs").alias("r")).select("_row", "r.start", F.split("r.words", " ").alias("w"))
    lead = F.least(F.col("at"), F.lit(window))
    placed = (run.select("_row", "start", "w", F.explode(F.array(*map(F.lit, spans)) if spans else F.lit(None).cast("array<int>")).alias("span"))
              .where("size(w) >= span")
              .select("*", F.explode(F.sequence(F.lit(0), F.size("w") - F.col("span"))).alias("at"))
              .select("_row", (F.col("start") + F.col("at")).alias("place"), lead.alias("lead"),
                      F.array_join(F.slice("w", F.col("at") + 1, F.col("span")), " ").alias("shingle"),
                      F.slice("w", F.col("at") - lead + 1, lead + window).alias("around")))
    known_shingles = shingles.select("shingle").distinct()
    rarity = placed.join(known_shingles, "shingle", "left_semi").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = (shingles.join(rarity, "shingle", "left")
              .groupBy("window", "size")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("p"))
              .where("p.n > 0").select("window", "size", "p.offset", "p.shingle"))
    found = (placed.join(rarest, "shingle")
             .where((F.col("lead") >= F.col("offset")) & (F.size("around") - F.col("lead") + F.col("offset") >= F.col("size")))
             .where(F.array_join(F.slice("around", F.col("lead") - F.col("offset") + 1, F.col("size")), " ") == F.col("window"))
             .select("_row", "window", (F.col("place") - F.col("offset")).alias("begin"),
                     (F.col("place") - F.col("offset") + F.col("size")).alias("end")))
    found = materialized(found)

    before = Window.partitionBy("_row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.col("begin"))))
    hits = (found.select("_row", "begin", "end").distinct().select("_row", fresh.alias("n"))
            .groupBy("_row").agg(F.sum("n").alias("n_hit")))
    named = (found.select("_row", "window").distinct().join(windows.select("window", "items"), "window")
             .select("_row", F.explode("items").alias("item"))
             .groupBy("_row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    none = F.array().cast("array<string>")
    # Documents with hits grow with the input, so they are shuffled, not broadcast through the driver.
    return (scanned.select("_row", "n_words").hint("merge").join(hits, "_row", "left").hint("merge").join(named, "_row", "left")
            .select("_row", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
                    F.coalesce("items", none).alias("items")))


def contaminated_words(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text", window: int = 13,
                       shingle: int = 5) -> DataFrame:
    """Count the words of each document that lie in a passage of ``window`` words of an item.

    Returns one row per document: ``key``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``n_items`` and ``items`` (sorted ids, as text, of items with occurring windows). Null
    and empty texts have no words. Items without words match nothing, items without an id count
    as hits but are not named, and repeated rows get equal results.

    A window can only occur where its rarest shingle does, so documents and windows are joined on
    that one alone. The place of the shingle in both must leave room for the whole window, and the
    words there must then equal the window's.
    """
    found = _scanned_rows(docs, items, key, text, item_key, item_text, window, shingle)
    return found.select(F.col("_row.id").alias(key), "n_words", "n_hit", "n_items", "items")


def is_contaminated() -> Column:
    """Whether hits make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                         item_key: str = "item_id", item_text: str = "text", window: int = 13, shingle: int = 5) -> DataFrame:
    """``docs`` without contaminated documents. All columns stay, and so do rows without a key and other
    texts under the key of a contaminated one."""
    found = (_scanned_rows(docs, items, key, text, item_key, item_text, window, shingle)
             .where(is_contaminated() & F.col("_row.id").isNotNull()).select(F.col("_row").alias("_found")).distinct())
    own = F.struct(docs[key].alias("id"), F.xxhash64(docs[text]).alias("text"))
    return docs.hint("merge").join(found, own == found["_found"], "left_anti")
