"""Sharding by rendezvous hashing of stable record keys over weighted shards.

Every shard draws a number for every key and the largest wins. A key's draws never change, so
a new shard takes over only the keys where it now draws highest, and no other key moves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of ``key`` among ``weights`` (shard number to weight).

    A shard gets keys in proportion to its weight; one of weight 0 gets none. Equal keys share
    a shard, NULL keys too.
    """
    draws = []
    for shard, weight in sorted(weights.items()):
        if weight < 0:
            raise ValueError(f"weight of shard {shard} is negative")
        if weight:
            # 52 bits of the hash, centred in their cell, give a number strictly between 0 and 1.
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12)
            draw = -F.lit(float(weight)) / F.log((bits + 0.5) / F.lit(float(1 << 52)))
            draws.append(F.struct(draw.alias("draw"), F.lit(shard).cast("int").alias("shard")))
    if not draws:
        raise ValueError("no shard has a positive weight")
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]
