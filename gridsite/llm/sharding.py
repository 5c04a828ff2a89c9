"""Stable placement of rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table.  Shards take turns to claim their next free slot until the table is
full.  A row's shard is the owner of the slot that its key hashes to.  Shards
get equal shares, and adding or removing one moves few other rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsite.sources.reports import read_table

#: A prime well above a hundred times the usual number of shards, for even shares.
SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Owner of each slot, as an index into ``shards``.  ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most as many as there are slots")
    seeds = [int.from_bytes(blake2b(s.encode(), digest_size=16).digest(), "big") for s in shards]
    at = [seed % slots for seed in seeds]
    step = [(seed >> 64) % (slots - 1) + 1 for seed in seeds]
    owner, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                return owner


def assign_shards(df: DataFrame, shards: Sequence[str], *, slots: int = SLOTS, key_col: str = "doc_id") -> DataFrame:
    """Shard of every row by its key.

    Returns the key, slot and shard, one row for each input row.  Equal keys,
    null keys included, share a shard.  The table that is broadcast has
    ``slots`` rows whatever the input.
    """
    table = df.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_slots(shards, slots))], "slot int, shard string"
    )
    slot = F.pmod(F.xxhash64(F.col(key_col)), F.lit(slots)).cast("int")
    return df.select(F.col(key_col), slot.alias("slot")).join(F.broadcast(table), "slot").select(key_col, "slot", "shard")


def assign_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 64 shards."""
    return assign_shards(read_table(spark, folder, "documents"), [f"shard-{i:03d}" for i in range(64)])
