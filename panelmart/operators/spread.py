"""Metro market series: aligning sale price, list price and price-cut share."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions.columns import safe_ratio
from panelmart.operators.reshape import METRO_MEASURES

SPREAD_COLUMNS = (
    "metro",
    "month",
    "median_sale_price",
    "median_list_price",
    "price_cut_share",
    "sale_to_list_ratio",
)


def align_series(
    long: DataFrame,
    measures: Sequence[str] = METRO_MEASURES,
    on: Sequence[str] = ("metro", "month"),
) -> DataFrame:
    """One row per key present in any measure, one column per measure, NULL where it has none.

    This is what chained full outer joins with merged keys return, planned as a single
    aggregation: one shuffle instead of three, and series starting or ending on different
    months still share a row.
    """
    return long.groupBy(*on).agg(
        *[F.max(F.when(F.col("measure") == F.lit(m), F.col("value"))).alias(m) for m in measures]
    )


def align_frames(
    frames: Mapping[str, DataFrame], on: Sequence[str] = ("metro", "month"), value: str = "value"
) -> DataFrame:
    """Align separate series frames (each ``on`` plus ``value``) into one row per key.

    The same result as chaining full outer joins with merged keys, one column per frame named
    after it, planned as a tagged union and one aggregation instead of a join per frame.
    """
    tagged = [
        df.select(*on, F.lit(name).alias("measure"), F.col(value).alias("value")) for name, df in frames.items()
    ]
    return align_series(reduce(DataFrame.unionByName, tagged), list(frames), on)


def select_regions(df: DataFrame, names: Sequence[str], col: str = "metro") -> DataFrame:
    """Keep rows whose region is one of ``names``, matched exactly."""
    return df.where(F.col(col).isin(list(names)))


def spread_table(long: DataFrame) -> DataFrame:
    """Aligned series plus ``sale / list``, NULL when either is missing or the list price is 0."""
    aligned = align_series(long)
    return aligned.select(
        *SPREAD_COLUMNS[:5],
        safe_ratio("median_sale_price", "median_list_price").alias("sale_to_list_ratio"),
    )


def spread_mart(long: DataFrame, regions: Sequence[str]) -> DataFrame:
    """The spread for chosen regions. The region filter runs on the input, below the
    aggregation, so it reaches the scan."""
    return spread_table(select_regions(long, regions))


def price_cut_gap(long: DataFrame, focus: str, baseline: str) -> DataFrame:
    """Per month: focus and baseline price-cut shares and their gap in percentage points."""
    cuts = long.where((F.col("measure") == F.lit("price_cut_share")) & F.col("metro").isin(focus, baseline))
    wide = cuts.groupBy("month").agg(
        F.max(F.when(F.col("metro") == F.lit(focus), F.col("value"))).alias("focus_share"),
        F.max(F.when(F.col("metro") == F.lit(baseline), F.col("value"))).alias("national_share"),
    )
    wide = wide.where(F.col("focus_share").isNotNull() | F.col("national_share").isNotNull())
    return wide.select(
        "month",
        "focus_share",
        "national_share",
        ((F.col("focus_share") - F.col("national_share")) * F.lit(100.0)).alias("cut_gap_pp"),
    )
