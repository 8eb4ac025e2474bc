"""Helpers shared by the corpus operators: lineage cuts, row identity, groups that are too large
for one task, and connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import shared_dir


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so that later steps neither
    recompute it nor depend on the executors that made it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def row_key(key: str, text: str) -> Column:
    """Identity of a row by its id and text. Rows that share an id but not a text stay apart, and
    rows without an id match themselves, since null fields of equal structs are equal."""
    return F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text"))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``rank``, a row's place among those of equal ``group`` from 0 on, and ``total``,
    how many these are. Null groups form one group.

    The rows are sorted once across all tasks. Only counts of each task's rows are summed up, so a
    group of any size is numbered by many tasks.
    """
    placed = materialized(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                          .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    everyone = Window.partitionBy("_group")
    parts = (placed.groupBy(F.col(group).alias("_group"), part.alias("_part"))
             .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .select("_group", "_part", F.sum("_n").over(everyone).alias("total"),
                     (F.sum("_n").over(everyone.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift")))
    return (placed.join(parts, (part == F.col("_part")) & placed[group].eqNullSafe(F.col("_group")))
            .select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("rank"), "total"))


def meeting_groups(rows: DataFrame, keys: list[str], item: str, block: int) -> DataFrame:
    """Deal rows into bounded groups ``(keys, first, second)`` so that any two rows with equal
    ``keys`` meet in one group.

    A key with up to ``block`` rows forms one group. A larger one is cut into blocks by a hash of
    ``item``, and every pair of blocks forms a group of its own, so no task receives a whole hot
    key. ``own`` tells whether a row belongs to the group's first block: in a group of two
    different blocks, only rows with unlike ``own`` need comparing. Keys with a single row drop out.

    The rows are always shuffled to their keys: Spark would judge rows that were just multiplied by
    the size of what they were made from, and broadcast all of them through the driver.
    """
    sizes = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .select(*keys, F.ceil(F.col("_n") / block).cast("int").alias("_blocks")))
    mine, other = F.col("_mine"), F.col("_other")
    return (rows.hint("merge").join(sizes, keys)
            .withColumn("_mine", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumns({"first": F.least(mine, other), "second": F.greatest(mine, other),
                          "own": mine <= other})
            .drop("_mine", "_other", "_blocks"))


def spanning_links(offsets: np.ndarray, close: Callable[[np.ndarray, np.ndarray], np.ndarray],
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect everything connected inside consecutive groups of items.

    ``offsets`` bounds the groups and ``close(i, j)`` tells which pairs of positions are linked.
    Pairs whose ends already hang together are neither tested nor returned, so a group of ``n``
    items gives fewer than ``n`` pairs even when all its items are linked.
    """
    sizes = np.diff(offsets)
    size, end = np.repeat(sizes, sizes), np.repeat(offsets[1:], sizes)
    root = np.arange(len(end))
    live = root.copy()
    left, right = [], []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    step = 1
    while len(live):
        live = live[size[live] > step]
        at = live[live + step < end[live]]
        at = at[root[at] != root[at + step]]
        linked = at[close(at, at + step)] if len(at) else at
        for i in linked.tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
        if len(linked):
            while (root[live] != root[root[live]]).any():
                root[live] = root[root[live]]
        step += 1
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the pairs ``(a, b)``: rows ``(node, component)`` for every node
    that is not the smallest of its component.

    Alternates two star operations until nothing changes: each node hands its larger neighbours,
    then its smaller ones, to the smallest neighbour it knows. The number of passes grows with
    the logarithm of the graph, and each is a few aggregates and joins, so neither a long chain
    nor a very large component lands in one task. The joins are shuffles, so no links pass through
    the driver.
    """
    def state(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()

    edges = materialized(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                      F.least("a", "b").alias("component")).distinct())
    before, now = None, state(edges)
    while now != before:
        both = edges.select(F.col("node").alias("u"), F.col("component").alias("v")).union(
            edges.select("component", "node"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.hint("merge").join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.hint("merge").join(lowest, "u").where("v <> m").select(F.col("v").alias("node"), F.col("m").alias("component"))
                 .union(lowest.select("u", "m")))
        edges = materialized(small.distinct())
        before, now = now, state(edges)
    return edges
