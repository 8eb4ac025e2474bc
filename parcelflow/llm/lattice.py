"""Near-duplicate embeddings by cosine, found through cells of the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .shared import components, materialized, meeting_groups, spanning_links

# Random projections to eight dimensions, each with a table of cells of its own.
TABLES = 4
# Cells beside its own in which a vector is also filed, nearest first.
PROBES = 3
# Edge scale of the cells, in units of the length of a vector.
CELL = 0.25
SEED = 7
# Vectors that are compared at once.
BLOCK = 1024


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, and where the sum is odd, round the
    coordinate that was closest to a tie the other way."""
    rounded = np.round(points)
    off = points - rounded
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    rounded[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return rounded


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """Decode 8-dimensional points to E8: the closer of the nearest even-sum integer point and the
    nearest such point shifted by one half in every coordinate."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


@cache
def neighbour_steps() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a cell to its neighbours."""
    whole = [[a if k == i else b if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    half = [signs for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(whole + half)


@cache
def projections(dims: int, tables: int) -> np.ndarray:
    """Random orthonormal maps from ``dims`` to eight dimensions; shorter vectors are padded."""
    rng = np.random.default_rng([SEED, dims])
    return np.stack([np.linalg.qr(rng.standard_normal((max(dims, 8), 8)))[0][:dims] for _ in range(tables)])


def cells(units: np.ndarray, tables: int = TABLES, probes: int = PROBES, cell: float = CELL) -> np.ndarray:
    """Cell numbers of unit vectors, ``tables * (1 + probes)`` to a row."""
    steps = neighbour_steps()
    weights = np.random.default_rng(SEED).integers(1, 1 << 62, 8) | 1
    out = []
    for table, project in enumerate(projections(units.shape[1], tables)):
        points = units @ project / cell
        home = nearest_lattice_point(points)
        near = np.argsort(-(points - home) @ steps.T, axis=1, kind="stable")[:, :probes]
        filed = np.concatenate([home[:, None], home[:, None] + steps[near]], axis=1)
        out.append(((2 * filed).astype(np.int64) * weights).sum(axis=2) * tables + table)
    return np.concatenate(out, axis=1)


def unit_rows(vectors: pa.Array, dims: int) -> np.ndarray:
    """Equally long vectors scaled to length one in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("dims").to_numpy()
        for dims in np.unique(lengths).tolist():
            part = batch.filter(pa.array(lengths == dims))
            found = np.sort(cells(unit_rows(part.column("vector"), dims)), axis=1)
            new = np.concatenate([np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)
            row = np.nonzero(new)[0]
            yield pa.RecordBatch.from_arrays(
                [part.column("label").take(pa.array(row)), pa.array(np.full(len(row), dims, np.int32)),
                 pa.array(found[new]), part.column("node").take(pa.array(row))], ["label", "dims", "cell", "node"])


def _groups(batches: Iterator[pa.RecordBatch]):
    """Member structs, unit vectors and bounds of groups, for runs of groups of equal dimensions."""
    for batch in batches:
        lengths = batch.column("dims").to_numpy()
        for dims in np.unique(lengths).tolist():
            part = batch.filter(pa.array(lengths == dims)).column("members")
            rows = part.flatten()
            offsets = part.offsets.to_numpy()
            yield rows, unit_rows(rows.field("vector"), dims), offsets - offsets[0]


def _linked(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for rows, units, offsets in _groups(batches):
        a, b = spanning_links(offsets, lambda i, j: np.einsum("ij,ij->i", units[i], units[j]) >= cosine)
        nodes = rows.field("node").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])


def _counted(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for rows, units, offsets in _groups(batches):
        nodes, copies = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("node", "copies"))
        own = rows.field("own").to_numpy(zero_copy_only=False)
        links = np.zeros(len(nodes), np.int64)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            part, mine = slice(start, end), own[start:end]
            linked = units[part] @ units[part].T >= cosine
            np.fill_diagonal(linked, False)
            if not mine.all():
                linked &= mine[:, None] != mine[None, :]
            links[part] = linked @ copies[part]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links)], ["node", "links"])


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or NaN component, and one unlike zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label", cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label and length whose cosine is at least ``cosine``.

    Returns one row per vector: ``key``, ``n_links`` (others linked directly), ``component_id``
    (smallest key that links reach, itself included) and ``kept`` (whether it is that smallest).
    Null, empty and zero vectors, vectors with null or non-finite components and rows without a
    label or key link with nothing.

    Equal vectors are first reduced to one. Each is then filed in lattice cells, and cells give
    links that hold each component together. Links are counted at the end inside each component,
    where every pair is compared once, so pairs are never written out.
    """
    v = F.col(vector)
    rows = vectors.select(F.col(key).cast("long").alias("_key"), F.col(label).alias("_label"), v.alias("_vector"),
                          (_usable(v) & F.col(label).isNotNull() & F.col(key).isNotNull()).alias("_usable"))
    classes = materialized(
        rows.where("_usable").groupBy(F.col("_label").alias("label"), F.col("_vector").alias("vector"))
        .agg(F.min("_key").alias("node"), F.count(F.lit(1)).alias("copies"))
        .withColumn("dims", F.size("vector")))
    kind = dict(classes.dtypes)["label"]
    filed = (classes.select("label", "dims", "node", "vector")
             .mapInArrow(_filed, f"label {kind}, dims int, cell long, node long"))
    shared = (meeting_groups(filed, ["label", "dims", "cell"], "node", BLOCK)
              .join(classes.select("node", "vector"), "node")
              .groupBy("label", "dims", "cell", "first", "second")
              .agg(F.collect_list(F.struct("node", "vector")).alias("members")).select("dims", "members"))
    groups = materialized(components(shared.mapInArrow(lambda b: _linked(b, cosine), "a long, b long").distinct()))
    # A component's smallest node is not listed by components(), so it joins its own group here.
    members = groups.union(groups.select("component", "component").distinct())
    counts = (meeting_groups(members, ["component"], "node", BLOCK)
              .join(classes.select("node", "vector", "dims", "copies"), "node")
              .groupBy("component", "first", "second", "dims")
              .agg(F.collect_list(F.struct("node", "vector", "copies", "own")).alias("members"))
              .select("dims", "members").mapInArrow(lambda b: _counted(b, cosine), "node long, links long")
              .groupBy("node").agg(F.sum("links").alias("links")))
    found = (classes.join(groups, "node", "left").join(counts, "node", "left")
             .select("label", "vector", F.coalesce("component", "node").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    on = (F.col("_usable") & (F.col("_label") == F.col("label")) & (F.col("_vector") == F.col("vector")))
    component = F.coalesce("component", "_key")
    return rows.join(found, on, "left").select(
        F.col("_key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("_key"), F.lit(False)).alias("kept"))
