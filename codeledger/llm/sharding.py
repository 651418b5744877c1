"""Placing rows on shards through a lookup table that shards fill in turns.

Every shard prefers the slots of a prime-sized table in an order of its own. The
shards take turns, each claiming its next free slot, until the table is full: all
get nearly equally many slots, and when a shard is added or removed, few slots
change hands. A row's place is then one lookup by the hash of its key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeledger.llm.texts import free_name

#: Slots of the table, a prime; at least a hundred for each shard keeps shards within about a percent.
SLOTS = 65537
#: Bytes of a file that shards are written in, about.
FILE_BYTES = 256 << 20


def _number(text: str, salt: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{salt}:{text}".encode(), digest_size=8).digest(), "little")


def is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the place in ``shards`` of the shard that claimed it."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots or not is_prime(slots):
        raise ValueError("a prime number of slots, no fewer than shards, and shards of different names are needed")
    at = [_number(s, "offset") % slots for s in shards]
    skip = [_number(s, "skip") % (slots - 1) + 1 if slots > 2 else 1 for s in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def shard_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``slot, shard`` for every slot."""
    return spark.createDataFrame([(slot, shards[s]) for slot, s in enumerate(fill_table(shards, slots))], "slot int, shard string")


def slot_of(key: str | Column, slots: int = SLOTS) -> Column:
    """The slot of a key. A null key has a slot like any other value."""
    col = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(col), F.lit(slots)).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``key, slot, shard`` for every row of ``rows``; rows with equal keys share a shard.

    The table has ``slots`` rows whatever the data's size, so it is broadcast.
    """
    placed = rows.select(F.col(f"`{key}`").alias("key")).withColumn("slot", slot_of("key", slots))
    return placed.join(F.broadcast(shard_table(rows.sparkSession, shards, slots)), "slot").select(F.col("key").alias(key), "slot", "shard")


def write_shards(rows: DataFrame, key: str, shards: list[str], path: str, slots: int = SLOTS, files: int | None = None) -> str:
    """Write every row to its shard's folder ``path/shard=<name>``, in up to ``files`` files a shard: by default eight, or as many as keep them near 256 MB.

    Rows of a shard are spread over files by a hash of the whole row, so that a key with very many rows isn't left to one task.
    """
    if "shard" in rows.columns:
        raise ValueError("the rows have a column named shard already")
    if files is None:
        texts = [F.coalesce(F.octet_length(f"`{name}`"), F.lit(0)) for name, kind in rows.dtypes if kind in ("string", "binary")]
        size = rows.agg(F.sum(sum(texts, F.lit(8 * len(rows.columns))))).first()[0] or 0
        files = max(8, -(-size // (len(shards) * FILE_BYTES)))
    slot, file = free_name(rows, "slot"), free_name(rows, "file")
    table = F.broadcast(shard_table(rows.sparkSession, shards, slots).withColumnRenamed("slot", slot))
    hashed = [F.col(f"`{f.name}`") for f in rows.schema if "map<" not in f.dataType.simpleString()]  # maps have no hash
    placed = rows.withColumns({slot: slot_of(F.col(f"`{key}`"), slots), file: F.pmod(F.xxhash64(*hashed), F.lit(files))}).join(table, slot)
    placed.repartition("shard", file).drop(slot, file).write.partitionBy("shard").parquet(path)
    return path
