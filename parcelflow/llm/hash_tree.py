"""A hash tree over a data set, kept as a log of its nodes. It proves that a row belongs to the data
set and is unchanged, without the other rows."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .shared import materialized, numbered

# Children of a node, and the levels above its leaves that one builder completes.
RUN = 16
LEVELS = 3
BLOCK = RUN ** LEVELS
DIGEST = 64


def row_hash(*values: Column) -> Column:
    """SHA-256 of some values in order, each preceded by its length so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_above(leaves: int) -> int:
    """Levels that a builder adds to its leaves, given how many leaves the whole tree has here."""
    return next((level for level in range(LEVELS) if RUN ** level >= leaves), LEVELS)


def completed(leaves: list[str], levels: int) -> str:
    """The nodes over some leaves in the order in which they complete: a node follows the last of its
    children at once. Digests are joined without a separator."""
    log, runs = [], [[] for _ in range(levels)]
    for count, node in enumerate(leaves, 1):
        log.append(node)
        for run in runs:
            run.append(node)
            if len(run) < RUN and count < len(leaves):
                break
            node = sha256("".join(run).encode()).hexdigest()
            log.append(node)
            run.clear()
    return "".join(log)


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where the log holds the node number ``index`` of a level: as many nodes complete before it as lie
    below it and in whole subtrees to its left."""
    width = RUN ** level
    end = min((index + 1) * width, leaves)
    return (sum(-(-end // RUN ** low) for low in range(level + 1)) - 1
            + sum(index * width // RUN ** high for high in range(level + 1, levels + 1)))


def sibling_steps(log: str, leaves: int, levels: int) -> list[list[str]]:
    """For each leaf, the digests to its node's left and right in every run on the way up, joined:
    ``[left, right, left, right, ...]`` from the leaf's own level on."""
    steps: list[list[str]] = [[]]
    for level in range(levels - 1, -1, -1):
        count, found = -(-leaves // RUN ** level), []
        for first in range(0, count, RUN):
            at = [DIGEST * position(level, i, leaves, levels) for i in range(first, min(first + RUN, count))]
            run = [log[p:p + DIGEST] for p in at]
            found += [["".join(run[:i]), "".join(run[i + 1:]), *steps[first // RUN]] for i in range(len(run))]
        steps = found
    return steps


def _logged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, totals = batch.column("leaves"), batch.column("total").to_pylist()
        logs = [completed(hashes[i].values.field("hash").to_pylist(), levels_above(n)) for i, n in enumerate(totals)]
        yield batch.append_column("log", pa.array(logs, pa.string()))


def _proven(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, (log, total, above) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("log", "total", "above")))):
            leaves = batch.column("leaves")[i].values
            steps = [own + above for own in sibling_steps(log, len(leaves), levels_above(total))]
            same = pa.array(np.full(len(leaves), i))
            yield pa.RecordBatch.from_arrays(
                [leaves.field("item"), leaves.field("hash"), pa.array(steps, pa.list_(pa.string())),
                 batch.column("subroot").take(same), batch.column("root").take(same)],
                ["item", "hash", "steps", "subroot", "root"])



def build(leaves: DataFrame) -> list[DataFrame]:
    """Trees over ``(group, rank, total, hash, item)``, one for each group, in tiers.

    Each row of a tier is the log of one builder, who takes up to ``BLOCK`` neighbouring leaves. The heads
    of their subtrees are the leaves of the next tier, until every group has a single head.
    """
    tiers = []
    while True:
        dealt = (leaves.groupBy("group", "total", F.floor(F.col("rank") / BLOCK).alias("block"))
                 .agg(F.sort_array(F.collect_list(F.struct("rank", "hash", "item"))).alias("leaves")))
        tiers.append(materialized(dealt.mapInArrow(_logged, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in dealt.schema)}, log string")))
        if tiers[-1].where(F.col("total") > BLOCK).isEmpty():
            return tiers
        leaves = tiers[-1].select("group", F.col("block").alias("rank"), F.ceil(F.col("total") / BLOCK).alias("total"),
                                  F.right("log", F.lit(DIGEST)).alias("hash"), F.col("block").alias("item"))


def heads(tiers: list[DataFrame]) -> DataFrame:
    """The root of each group's tree as ``(group, hash)``."""
    return tiers[-1].select("group", F.right("log", F.lit(DIGEST)).alias("hash"))


def prove(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with the steps that lead from it to the root: ``(item, hash, steps, subroot, root)``.

    ``above`` holds ``(group, above, subroot, root)``, the steps that follow those of a group's own tree.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    for number, tier in reversed(list(enumerate(tiers))):
        above = above.withColumnsRenamed({"group": "_group", "block": "_block"})
        joined = tier.join(above, tier["group"].eqNullSafe(F.col("_group")) & (tier["block"] == F.col("_block")))
        if number:  # the items of upper tiers are blocks of the tier below, which needs their group as well
            joined = joined.withColumn("leaves", F.transform("leaves", lambda x: F.struct(
                x["hash"].alias("hash"), F.struct(F.col("group").alias("group"), x["item"].alias("block")).alias("item"))))
        item = joined.schema["leaves"].dataType.elementType["item"].dataType.simpleString()
        proven = joined.select("leaves", "log", "total", "above", "subroot", "root").mapInArrow(
            _proven, f"item {item}, hash string, steps array<string>, subroot string, root string")
        above = proven.select("item.group", "item.block", F.col("steps").alias("above"), "subroot", "root") if number else proven
    return above


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf digest and the steps of a proof lead to."""
    return F.aggregate(F.sequence(F.lit(1), F.size(steps), F.lit(2)), leaf, lambda node, i: F.sha2(
        F.concat(F.element_at(steps, i.cast("int")), node, F.element_at(steps, i.cast("int") + 1)), 256))


def proofs(rows: DataFrame, values: list[str], received: list[str] | None = None, key: str = "doc_id",
           group: str = "source") -> DataFrame:
    """Build the hash tree of a data set and a proof for each row, and check rows as received.

    ``values`` are the columns that make up a row and ``received``, in the same order, those that hold them
    as they came back from elsewhere; without it each row is checked as it is. Returns one row per row:
    ``key``, ``leaf`` (its digest), ``subroot`` (of its group), ``root`` (of the data set), ``steps`` (digests
    to the left and right on the way up, ``[left, right, ...]``), ``folded_root`` (what the received row and
    the steps lead to) and ``verified`` (whether that is the root).

    Leaves of a group ascend by key, null first, and rows that share a key by their digest; equal rows are
    leaves of their own. Groups ascend as well, null first. Null and empty values have different digests.
    An empty table has no root.
    """
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), row_hash(*[F.col(c) for c in values]).alias("hash"),
                         row_hash(*[F.col(c) for c in received or values]).alias("received"))
    trees = build(numbered(leaves, "group", "key", "hash").select(
        "group", "rank", "total", "hash", F.struct("key", "received").alias("item")))
    groups = heads(trees).select(F.lit(0).alias("all"), F.struct("group").alias("item"), "hash")
    top = build(numbered(groups, "all", "item").select(F.col("all").alias("group"), "rank", "total", "hash", "item"))
    start = heads(top).select("group", F.array().cast("array<string>").alias("above"), F.col("hash").alias("subroot"), F.col("hash").alias("root"))
    above = prove(top, start).select("item.group", F.col("steps").alias("above"), F.col("hash").alias("subroot"), "root")
    folded = F.when(F.size("steps") > 0, fold(F.col("item.received"), F.col("steps"))).otherwise(F.col("item.received"))
    return (prove(trees, above)
            .select(F.col("item.key").alias(key), F.col("hash").alias("leaf"), "subroot", "root", "steps", folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
