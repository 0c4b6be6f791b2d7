"""Balanced shard assignment with Maglev consistent hashing (Eisenbud et al., "Maglev", NSDI 2016).

Each shard's name determines its preference order over the slots of a prime-sized lookup table, and
shards claim their next preferred free slot in round-robin order. Slot counts therefore differ by at
most one between shards, and adding or removing a shard reassigns few other slots.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.frames import create_local_df

TABLE_SLOTS = 65_537

# Keeps the lookup table small enough to broadcast, while supporting 20,000 shards at 100 slots each.
MAX_TABLE_SLOTS = 1 << 21


def shard_names(n_shards: int) -> list[str]:
    """Return numbered shard names. Increasing the count only appends names, so most rows keep their shard."""
    return [f"shard-{i:05d}" for i in range(n_shards)]


def build_lookup_table(shards: Iterable[str], slots: int = TABLE_SLOTS) -> list[str]:
    """Return the shard that owns each slot. Order and duplicates in ``shards`` do not affect the result."""
    names = sorted(set(shards))
    if not 2 <= slots <= MAX_TABLE_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime of at most {MAX_TABLE_SLOTS}."
        )
    if not 0 < len(names) <= slots:
        raise ValueError("There must be at least one shard, and a slot for each.")
    # With a prime number of slots, any stride visits every slot before it repeats one.
    next_slot = {
        name: xxhash.xxh64_intdigest(name.encode(), seed=0) % slots for name in names
    }
    stride = {
        name: xxhash.xxh64_intdigest(name.encode(), seed=1) % (slots - 1) + 1
        for name in names
    }
    owners: dict[int, str] = {}
    for name in islice(cycle(names), slots):
        while next_slot[name] in owners:
            next_slot[name] = (next_slot[name] + stride[name]) % slots
        owners[next_slot[name]] = name
    return [owners[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Iterable[str],
    key_cols: Sequence[str] = ("doc_id",),
    slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Add or replace ``slot`` and ``shard``, using a broadcast join with the lookup table to avoid a shuffle.

    Assignment depends only on ``key_cols``, not on the text or its length. Rows with equal keys go to
    the same shard, and null keys are valid. Empty input yields empty output.
    """
    lookup_df = create_local_df(
        df.sparkSession,
        enumerate(build_lookup_table(shards, slots)),
        "slot long, shard string",
    )
    slot = F.pmod(
        F.xxhash64(*(F.col(name).cast("string") for name in key_cols)), F.lit(slots)
    )
    hashed_df = df.withColumn("slot", slot).drop("shard")
    return hashed_df.join(
        F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"], "left"
    ).drop(lookup_df["slot"])


def write_shards(df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows to a new directory as Parquet, partitioned by ``shard``, and read them back.

    Adaptive query execution splits a large shard across multiple tasks, each of which writes its own file.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").option(
        "compression", "zstd"
    ).parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)
