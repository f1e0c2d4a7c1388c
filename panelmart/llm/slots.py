"""Gapless numbers within groups, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str, blocks: int = 256) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, in any but a fixed order.

    Rows are spread over ``blocks`` blocks by a hash of their ``order`` columns and numbered
    within group and block; a small table of block sizes gives each block its first number. So
    a group with a third of all rows is numbered by many tasks. ``order`` should tell rows
    apart; equal rows may swap numbers. ``df`` is read twice, so it should be cheap or stored.
    """
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy(*groups, "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *(F.col(g).alias(f"_{g}") for g in groups), F.col("_block").alias("_b"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    same = F.col("_block") == F.col("_b")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    within = Window.partitionBy(*groups, "_block").orderBy(*order)
    placed = dealt.withColumn("_row", F.row_number().over(within) - 1).join(starts, same)
    return placed.withColumn(name, F.col("_start") + F.col("_row")).select(*df.columns, name)
