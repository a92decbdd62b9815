"""Place documents on shards with a lookup table that shards fill in turns.

Every shard prefers the slots of a prime-sized table in an order of its own, given by
an offset and a step. The shards take turns, each claiming its most preferred free slot,
until the table is full. Shares differ by one slot at most, and when a shard comes or
goes, few other slots change hands. A key is placed by one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots; a prime well over the number of shards, so that shares are even.
SLOTS = 65_537


def slot_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Number of the shard that owns each slot. ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one and at most one a slot")
    digests = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:16], "big") for name in shards]
    wish = [d % slots for d in digests]
    step = [d // slots % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[wish[shard]] >= 0:
            wish[shard] = (wish[shard] + step[shard]) % slots
        owner[wish[shard]] = shard
    return owner


def place_on_shards(docs: DataFrame, shards: Sequence[str], key_cols: Sequence[str] = ("doc_id",), slots: int = SLOTS) -> DataFrame:
    """All columns and rows of ``docs`` plus ``shard``, the name of the shard.

    Rows with equal keys share a shard, null keys too. An existing column ``shard`` is
    replaced. The table has ``slots`` rows whatever the corpus, so it is broadcast.
    """
    spark = docs.sparkSession
    owners = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(slot_table(shards, slots))], "slot_of_key long, shard string")
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(slots)).alias("slot_of_key")
    # As one struct, the columns can't clash with those of the table.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"]).alias("row")
    return docs.select(row, slot).join(F.broadcast(owners), "slot_of_key").select("row.*", "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder of Parquet files for each shard below ``path``. Rows are dealt
    out evenly within a shard, so a large shard is written by several tasks."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
