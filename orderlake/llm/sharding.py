"""Placement of documents on shards through a permutation-filled lookup table.

Each shard has its own preference order over the slots of a table of prime
size.  The shards take turns, each claiming the first free slot it prefers,
until the table is full.  Shards then own equal parts of the table, and when a
shard is added or removed few slots change hands, so few documents move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # prime, so that every step size visits all slots


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the owning shard for every slot of the table."""
    if not 0 < len(shards) <= slots or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, at least one and at most one per slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the table size must be prime")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        start, step = (int.from_bytes(digest[k:k + 8], "big") for k in (0, 8))
        orders.append([start % slots, step % (slots - 1) + 1])
    table, free = [-1] * slots, slots
    while free:
        for shard, order in enumerate(orders):
            while table[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % slots
            table[order[0]] = shard
            free -= 1
            if not free:
                break
    return table


def place_on_shards(rows: DataFrame, key: list[Column], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (its name) to every row.

    A row's slot is the hash of its key columns; equal keys share a shard, so
    list a second column when one key may be frequent or NULL.  The table has
    ``slots`` rows whatever the input, so it is broadcast and no input row is
    shuffled.  Same-named columns are replaced.
    """
    spark = rows.sparkSession
    owners = F.from_json(F.lit(str(lookup_table(shards, slots))), "array<int>")
    names = F.array(*map(F.lit, shards))
    table = spark.range(1).select(F.posexplode(owners).alias("__slot", "__owner")).select(
        "__slot", F.get(names, F.col("__owner")).alias("__shard"))
    keyed = rows.withColumn("__key", F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int"))
    placed = keyed.join(F.broadcast(table), F.col("__key") == F.col("__slot"))
    return placed.withColumns({"slot": F.col("__slot"), "shard": F.col("__shard")}).drop(
        "__key", "__slot", "__shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed rows as Parquet, one folder per shard, replacing ``path``.

    The slots of a shard are dealt over ``files_per_shard`` tasks, so a shard
    need not fit one task.
    """
    deal = F.pmod(F.col("slot"), F.lit(files_per_shard))
    placed.repartition(F.col("shard"), deal).write.mode("overwrite").partitionBy("shard").parquet(path)
