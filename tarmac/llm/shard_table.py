"""Sharding by a permutation-filled lookup table."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The owner, as an index into ``shards``, of each slot of a prime-sized table.

    A shard prefers slots in an order of its own: it starts at one hash of its name and walks by a
    step that another hash gives, which visits every slot as their number is prime. The shards take
    turns to claim the first slot they prefer that is still free, so their shares differ by one
    slot at most, and when a shard joins or leaves few other slots change hands."""
    if not _is_prime(slots):
        raise ValueError(f"{slots} slots: the number must be prime")
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be named, differ, and be no more than the slots")
    start = [crc32(b"start " + s.encode()) % slots for s in shards]
    step = [crc32(b"step " + s.encode()) % (slots - 1) + 1 for s in shards]
    # Turns follow the names, so the order of the list does not matter.
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    owner, at, free = np.full(slots, -1), start[:], slots
    while free:
        for i in turns[:free]:
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            free -= 1
    return owner.tolist()


def with_shard(docs: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot``, the hash of ``key`` modulo the table's size, and ``shard``, the name
    of the slot's owner. Columns of these names are replaced. Rows with equal keys share a
    shard; a null key is a key like any other.

    The table has ``slots`` entries whatever the data's size. Spark sends it to every task as a
    broadcast relation, and a row's place is one probe of it."""
    session = docs.sparkSession
    owners = session.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(fill_table(shards, slots))],
        "slot int, shard string")
    placed = docs.drop("slot", "shard").withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(owners), "slot").select(*placed.columns, "shard")


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a frame with a ``shard`` column into one folder per shard below ``path``. Rows of one
    shard are spread over as many tasks as their number needs."""
    sizes = placed.groupBy("shard").agg(F.ceil(F.count("*") / rows_per_file).alias("_parts"))
    spread = placed.join(F.broadcast(sizes), "shard").withColumn(
        "_part", (F.rand(7) * F.col("_parts")).cast("int"))
    spread.repartition("shard", "_part").drop("_part", "_parts").write.partitionBy("shard").parquet(
        path)
