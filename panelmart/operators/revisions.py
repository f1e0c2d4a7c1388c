"""What changed between two releases of a wide table whose publisher revises history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions.columns import pad_zip, safe_ratio
from panelmart.functions.periods import ID_COLUMNS, month_columns
from panelmart.operators.reshape import CELLS, pack_periods, unpivot_periods


def compare_cells(new: DataFrame, old: DataFrame) -> DataFrame:
    """``region_id, month, old_value, new_value, change`` for every cell with a value in a release.

    ``change`` is unchanged, revised, added (only in ``new``) or withdrawn (only in ``old``).
    Exact copies of a row count once; of rows that differ under one id the largest value
    counts. The releases may have different months. One shuffle brings a cell's values together.
    """
    newer, older = (unpivot_periods(wide, ["region_id"], dedupe=True) for wide in (new, old))
    none = F.lit(None).cast("double")
    sides = newer.select("region_id", "month", none.alias("old_value"), F.col("value").alias("new_value")).union(
        older.select("region_id", "month", "value", none)
    )
    cells = sides.groupBy("region_id", "month").agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    change = (
        F.when(F.col("old_value").isNull(), "added")
        .when(F.col("new_value").isNull(), "withdrawn")
        .when(F.col("old_value") == F.col("new_value"), "unchanged")
        .otherwise("revised")
    )
    return cells.withColumn("change", change)


def revision_summary(cells: DataFrame) -> DataFrame:
    """Per month: cells by kind of change, and the largest relative revision of a value other than 0."""
    kinds = ("unchanged", "revised", "added", "withdrawn")
    size = safe_ratio(F.abs(F.col("new_value") - F.col("old_value")), F.abs("old_value"))
    return cells.groupBy("month").agg(
        *(F.count_if(F.col("change") == kind).alias(kind) for kind in kinds),
        F.max(F.when(F.col("change") == "revised", size)).alias("max_revision"),
    )


def zip_digests(wide: DataFrame) -> DataFrame:
    """``zip_code, state, digest``: 128 bits that stand for all a release says about a zip.

    Every cell with a value counts, with its month, and so do metro and county. Two releases
    are compared by these few bytes per zip instead of by all their cells. Neither the order of
    the month columns nor a new month without a value changes a digest, and copies of a row
    count once.
    """
    months = sorted(month_columns(wide.columns, ID_COLUMNS, "zip table"), key=lambda m: m[1])
    packed = pack_periods(wide, ["region_name", "state", "metro", "county_name"], months)
    dates = F.expr("array(" + ", ".join(f"DATE'{day.isoformat()}'" for _, day in months) + ")")
    cells = F.filter(F.arrays_zip(dates.alias("month"), F.col(CELLS).alias("value")), lambda c: c["value"].isNotNull() & ~F.isnan(c["value"]))
    said = packed.withColumn("said", cells).select(
        pad_zip("region_name").alias("zip_code"), "state",
        F.xxhash64("said", "metro", "county_name").alias("a"), F.xxhash64(F.lit(1), "said", "metro", "county_name").alias("b"),
    )
    return said.distinct().groupBy("zip_code", "state").agg(F.struct(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).alias("digest"))


def changed_zips(new: DataFrame, old: DataFrame) -> DataFrame:
    """``zip_code, state`` of every zip whose digest differs, or that only one of the releases has.

    A zip found in several states is named with all of them: its rows form one series, so a change
    in one state moves figures in the others.
    """
    differs = F.max(F.expr("sides < 2 or digests > 1")).over(Window.partitionBy("zip_code"))
    return (
        new.withColumn("side", F.lit(1)).union(old.withColumn("side", F.lit(2)))
        .groupBy("zip_code", "state")
        .agg(F.count("*").alias("sides"), F.count_distinct("digest").alias("digests"))
        .withColumn("differs", differs).where("differs").select("zip_code", "state")
    )
