"""Hard negatives for contrastive training: rows of another label that score nearly as high for an
anchor as one of its own label. Angles to a few reference directions bound all scores beforehand."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .shared import materialized, numbered

# Components are scaled by this factor and rounded down, so that scores are whole numbers.
SCALE = 256
# Reference directions to which every row stores its angle.
REFERENCES = 8
# Anchors that are compared with all rows in one pass; they are what a task holds in memory.
ANCHORS = 8192
# Neighbouring rows that share one interval of angles and of norms.
TILE = 64
SEED = 11
# Whole numbers up to here are exact in double precision.
EXACT = 2.0 ** 53
LAST = (1 << 63) - 1


def whole(vector: Column) -> Column:
    """Scaled components, rounded down and cut off at 64 bits."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of equal length; shorter ones are filled up with zeros."""
    offsets, flat = vectors.offsets.to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = flat
    return out


def _directions(dims: int) -> np.ndarray:
    found = np.random.default_rng(SEED).standard_normal((dims, REFERENCES))
    return found / np.linalg.norm(found, axis=0)


def _angled(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    directions = _directions(dims)
    for batch in batches:
        rows = matrix(batch.column("vector"), dims)
        norm = np.linalg.norm(rows, axis=1)
        angles = np.arccos(np.clip(rows @ directions / np.maximum(norm, 1)[:, None], -1, 1))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(norm), pa.array(list(angles), pa.list_(pa.float64())),
             pa.array(angles.argmin(axis=1)), pa.array(angles.min(axis=1))], [*batch.schema.names, "norm", "angles", "near", "angle"])


@dataclass
class Anchors:
    """A bounded number of anchors, and for each of its searches the range of scores looked for."""

    row: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    norm: np.ndarray
    angles: np.ndarray
    search: np.ndarray  # which anchor each search belongs to
    low: np.ndarray
    high: np.ndarray

    def bounds(self, norm: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each anchor can have with any row of a tile.

        By the triangle inequality, two directions are at least as far apart as their angles to a third
        one differ, and at most as far as these add up. The bounds are widened by more than rounding.
        """
        near, far = angles.min(axis=0), angles.max(axis=0)
        least = np.maximum(np.maximum(near - self.angles, self.angles - far), 0).max(axis=1)
        most = np.minimum(np.minimum(self.angles + far, 2 * np.pi - self.angles - near), np.pi).min(axis=1)
        short, long = self.norm * norm.min(), self.norm * norm.max()
        highest, lowest = np.cos(least), np.cos(np.maximum(most, least))
        slack = long * 1e-6 + 1
        return (np.where(lowest > 0, short, long) * lowest - slack, np.where(highest > 0, long, short) * highest + slack)


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those beyond 64 bits are cut off there."""
    if np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1] < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    whole_anchors, whole_rows = ([[int(x) for x in v] for v in part] for part in (anchors, rows))
    return np.array([[max(-LAST, min(LAST, sum(x * y for x, y in zip(a, b)))) for b in whole_rows] for a in whole_anchors], np.int64)


def _best(batches: Iterator[pa.RecordBatch], anchors: Anchors, count: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The best ``count`` rows of these batches for each search, highest score and smallest key first."""
    none = np.iinfo(np.int64)
    shape = len(anchors.search), count
    best, keys, rows = np.full(shape, none.min), np.full(shape, none.max), np.full(shape, -1)
    for batch in batches:
        vectors, norm = matrix(batch.column("vector"), anchors.vector.shape[1]), batch.column("norm").to_numpy()
        angles = batch.column("angles").flatten().to_numpy().reshape(-1, REFERENCES)
        row, key = batch.column("row").to_numpy(), batch.column("key").to_numpy()
        label = np.array(batch.column("label").to_pylist(), object)
        for start in range(0, len(row), TILE):
            tile = slice(start, start + TILE)
            lowest, highest = anchors.bounds(norm[tile], angles[tile])
            wanted = np.maximum(anchors.low, best[:, -1])
            own = anchors.label[:, None] == np.array(sorted(set(label[tile])), object)
            fit = (own if same_label else ~own).any(axis=1)[anchors.search]
            live = np.flatnonzero(fit & (highest[anchors.search] >= wanted) & (lowest[anchors.search] <= anchors.high))
            if not len(live):
                continue
            used, at = np.unique(anchors.search[live], return_inverse=True)
            fits = (anchors.label[used, None] == label[None, tile]) == same_label
            fits &= anchors.row[used, None] != row[None, tile]
            found = scores(anchors.vector[used], vectors[tile])[at]
            fits = fits[at] & (found >= wanted[live, None]) & (found <= anchors.high[live, None])
            some = fits.any(axis=1)
            live, found, fits = live[some], found[some], fits[some]
            wide = len(live), found.shape[1]
            every = (np.hstack([best[live], np.where(fits, found, none.min)]),
                     np.hstack([keys[live], np.where(fits, np.broadcast_to(key[tile], wide), none.max)]),
                     np.hstack([rows[live], np.where(fits, np.broadcast_to(row[tile], wide), -1)]))
            order = np.lexsort((every[1], ~every[0]), axis=1)[:, :count]
            best[live], keys[live], rows[live] = (np.take_along_axis(x, order, axis=1) for x in every)
    search, place = np.nonzero(rows >= 0)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (search, best[search, place], keys[search, place], rows[search, place])],
                                     ["search", "score", "key", "row"])


def _search(rows: DataFrame, anchors: Anchors, count: int, same_label: bool) -> DataFrame:
    """The best rows of each search over the whole table, as ``(search, place, score, key)``. Every task
    sends its own best ones only."""
    held = rows.sparkSession.sparkContext.broadcast(anchors)
    partial = rows.mapInArrow(lambda batches: _best(batches, held.value, count, same_label), "search long, score long, key long, row long")
    ranked = F.sort_array(F.collect_list(F.struct(F.bitwise_not("score").alias("behind"), "key", "row")))
    return (partial.groupBy("search").agg(F.slice(ranked, 1, count).alias("found"))
            .select("search", F.posexplode("found").alias("place", "f"))
            .select("search", "place", F.bitwise_not("f.behind").alias("score"), "f.key"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score between
    ``low`` and ``high`` percent of the positive.

    A score is the inner product of two vectors of whole numbers (see ``whole``). The positives of an anchor
    are the ``positives`` other rows of its label that score highest. Ties go to the smaller key. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without a key, label or vector, and those with a null or non-finite component, take no part.
    Repeated rows count as rows of their own. Shorter vectors are filled up with zeros. Scores are exact
    and cut off at 64 bits.

    Anchors are worked off in passes of ``ANCHORS``, which every task compares with its own rows. Rows lie
    in tiles of like label and direction. Only where the score bounds of a tile overlap the range that an
    anchor looks for are scores computed.
    """
    v = F.col(vector)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    used = (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite)
            .select(F.col(key).cast("long").alias("key"), F.col(label).cast("string").alias("label"), whole(v).alias("vector"), is_anchor.alias("anchor")))
    dims = max(used.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    rows = materialized(
        used.mapInArrow(lambda batches: _angled(batches, dims), "key long, label string, vector array<double>, anchor boolean, "
                        "norm double, angles array<double>, near long, angle double")
        .repartitionByRange("label", "near", "angle", "key").sortWithinPartitions("label", "near", "angle", "key")
        .withColumn("row", F.monotonically_increasing_id()))
    anchors = materialized(numbered(rows.where("anchor").withColumn("all", F.lit(0)), "all", "key", "row"))
    kinds = "search long, anchor_id long, positive_id long, positive_score long"
    out = rows.sparkSession.createDataFrame([], f"{kinds.replace('search long, ', '')}, rank int, negative_id long, negative_score long")
    for start in range(0, anchors.count(), ANCHORS):
        part = anchors.where(F.col("rank").between(start, start + ANCHORS - 1)).toArrow().combine_chunks()
        column = {name: part.column(name).combine_chunks() for name in ("row", "key", "label", "vector", "norm", "angles")}
        keys, every = column["key"].to_pylist(), np.arange(part.num_rows)
        held = Anchors(column["row"].to_numpy(), np.array(column["label"].to_pylist(), object), matrix(column["vector"], dims), column["norm"].to_numpy(),
                       matrix(column["angles"], REFERENCES), every, np.full(len(every), -LAST), np.full(len(every), LAST))
        # At most ``positives`` rows for each anchor of the pass.
        found = [(r["search"], r["key"], r["score"]) for r in _search(rows, held, positives, True).collect()]
        found = [(at, k, s, -(-low * s // 100), high * s // 100) for at, k, s in found if -(-low * s // 100) <= high * s // 100]
        if not found:
            continue
        at, _, _, least, most = (np.array(x, np.int64) for x in zip(*found))
        searches = rows.sparkSession.createDataFrame([(i, keys[a], k, s) for i, (a, k, s, _, _) in enumerate(found)], kinds)
        held = replace(held, search=at, low=least, high=most)
        out = out.unionByName(materialized(
            _search(rows, held, negatives, False).join(searches, "search")
            .select("anchor_id", "positive_id", "positive_score", (F.col("place") + 1).cast("int").alias("rank"),
                    F.col("key").alias("negative_id"), F.col("score").alias("negative_score"))))
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
