"""Placing rows on shards through a lookup table that changes little when shards come or go.

Every shard prefers the slots of a prime-sized table in its own order.  The
shards take turns, each claiming its next free slot, until the table is full; so
all get nearly equally many.  A row's key is hashed to a slot, and the table
travels with the query, so placing a row takes constant time and no shuffle.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A prime, and large against the number of shards, for nearly equal shares.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard of each slot, as its position in ``shards``."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be different names, at least one")
    if len(shards) > slots:
        raise ValueError("the table needs a slot for each shard at least")
    table, steps, places = [-1] * slots, [], []
    for name in shards:
        digest = sha256(name.encode()).digest()
        places.append(int.from_bytes(digest[:8]) % slots)
        steps.append(1 + int.from_bytes(digest[8:16]) % (slots - 1))
    left = slots
    while left:
        for shard in range(min(len(shards), left)):
            while table[places[shard]] >= 0:
                places[shard] = (places[shard] + steps[shard]) % slots
            table[places[shard]] = shard
            left -= 1
    return table


def slot(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(slots)).cast("int")


def place(rows: DataFrame, shards: list[str], key_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by its key alone.

    Equal keys share a shard, null keys as well.  Columns already named ``slot``
    or ``shard`` are replaced.
    """
    table = F.from_json(F.lit(str(lookup_table(shards, slots))), "array<int>")
    names = F.from_json(F.to_json(F.array(*map(F.lit, shards))), "array<string>")
    return (rows.withColumn("slot", slot(F.col(key_col), slots))
            .withColumn("shard", F.get(names, F.get(table, F.col("slot")))))


def write_shards(rows: DataFrame, folder: str, shards: list[str], key_col: str = "doc_id", files_per_shard: int = 4) -> None:
    """Write every row into its shard's folder.

    Each shard's rows are dealt over several tasks by a hash of the whole row, so
    that no task holds a whole shard, even if all its rows have one key.
    """
    placed = place(rows, shards, key_col)
    part = F.pmod(F.xxhash64(*(F.col(c) for c in rows.columns)), F.lit(files_per_shard))
    (placed.repartition(len(shards) * files_per_shard, "shard", part)
     .write.partitionBy("shard").parquet(folder))
