"""Place rows on shards with a lookup table that stays nearly the same when shards change."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, functions as F

# Slots of the table: a prime, well above a hundred times the number of shards.
SLOTS = 65537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number that owns each slot.

    Every shard prefers the slots in an order of its own, set by its name. The shards take turns,
    each claiming the first free slot in its order, until the table is full. Shares differ by one
    slot at most, and adding or removing a shard moves few slots besides its own.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must have distinct names, at least one, and no more than there are slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime, so that every step visits all of them")
    at = [crc32(f"offset {name}".encode()) % slots for name in shards]
    step = [crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    table, left = [-1] * slots, slots
    while left:
        for shard in range(min(len(shards), left)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            left -= 1
    return table


def lookup(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The table as rows ``(slot, shard)``; its size is fixed by ``slots``, never by the data."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.array(*[F.lit(name) for name in shards])
    return (spark.range(1).select(F.posexplode(owners).alias("_slot", "_owner"))
            .select("_slot", F.get(names, F.col("_owner").cast("int")).alias("_shard")))


def assign_shards(rows: DataFrame, shards: list[str], key: str = "doc_id", out: str = "shard",
                  slots: int = SLOTS) -> DataFrame:
    """Add the shard of each row as column ``out``, replacing a column of that name.

    A row's slot is a hash of its key, so equal keys go to one shard wherever and whenever they
    are placed. Rows without a key have nothing to keep together and are spread by their other
    columns. The table is broadcast: placement is one lookup, without a shuffle.
    """
    rest = [rows[f"`{c}`"] for c, kind in rows.dtypes if c != key and "map<" not in kind and kind != "variant"]
    hashed = F.when(rows[key].isNotNull(), F.xxhash64(rows[key])).otherwise(F.xxhash64(*rest) if rest else F.lit(0).cast("long"))
    kept = [c for c in rows.columns if c.lower() != out.lower()]
    table = F.broadcast(lookup(rows.sparkSession, shards, slots))
    placed = rows.join(table, F.pmod(hashed, F.lit(slots)).cast("int") == table["_slot"])
    return placed.select(*[rows[f"`{c}`"] for c in kept], table["_shard"].alias(out))
