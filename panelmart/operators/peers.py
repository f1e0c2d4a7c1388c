"""Peer groups: metro sizes, the top-N metros, their monthly medians, growth and rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions.columns import pad_zip, relative_change
from panelmart.functions.periods import ID_COLUMNS, month_columns
from panelmart.operators.growth import series_window
from panelmart.operators.medians import group_medians
from panelmart.operators.reshape import CELLS, pack_periods


def group_sizes(
    staged: DataFrame, group: str = "metro", member: str = "zip_code", name: str = "zip_count"
) -> DataFrame:
    """Distinct members per non-NULL group over all history.

    Spark plans the distinct count in two phases keyed first by (group, member), so a hot
    group's members spread over many tasks before the final count.
    """
    return (
        staged.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.count_distinct(member).cast("bigint").alias(name))
    )


def metro_zip_counts(wide: DataFrame, floor: float = 10000.0) -> DataFrame:
    """Per metro, the distinct postal codes with any value above ``floor``, from the wide zip table.

    Equal to ``group_sizes`` of the staged panel, but a zip stays one row: its months are looked
    through where they lie, not unpivoted and counted again.
    """
    packed = pack_periods(wide, ["region_name", "metro"], month_columns(wide.columns, ID_COLUMNS, "zip table"))
    counted = F.exists(CELLS, lambda x: ~F.isnan(x) & (x > F.lit(float(floor))))
    return group_sizes(packed.where(counted).select("metro", pad_zip("region_name").alias("zip_code")))


def top_groups(
    sizes: DataFrame, n: int = 50, group: str = "metro", size: str = "zip_count"
) -> DataFrame:
    """The ``n`` largest groups, ties broken by name ascending (binary order), ranked 1..n.

    The sort is a bounded top-k (``TakeOrderedAndProject``); the rank window then runs over
    at most ``n`` rows.
    """
    top = sizes.orderBy(F.desc(size), F.asc(group)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc(size), F.asc(group)))
    return top.select(group, size, rank.cast("bigint").alias("size_rank"))


def restrict_to(df: DataFrame, groups: DataFrame, on: str = "metro") -> DataFrame:
    """Keep rows whose ``on`` value is in ``groups`` (an IN subquery as a left-semi join).

    ``groups`` is a top-n result, bounded by n rows, so it is broadcast.
    """
    return df.join(F.broadcast(groups.select(on)), on, "left_semi")


def metro_monthly_medians(
    staged: DataFrame,
    top: DataFrame,
    method: str = "approx",
    accuracy: int = 10000,
) -> DataFrame:
    """Median value and row count per top metro and month (at most ``n`` metros times months)."""
    peers = restrict_to(staged, top, "metro")
    return group_medians(
        peers,
        ["metro", "month"],
        "value",
        method=method,
        name="metro_median",
        count_name="zip_rows",
        accuracy=accuracy,
        few_groups=True,
    ).select("metro", "month", "metro_median", F.col("zip_rows").cast("bigint").alias("zip_rows"))


def rank_within_period(df: DataFrame, metric: str, period: str = "month", name: str = "rank") -> DataFrame:
    """Rank rows within each period by ``metric``, highest first; ties share a rank and leave gaps.

    A period holds one row per peer, so each window partition is bounded by the peer count.
    """
    w = Window.partitionBy(period).orderBy(F.desc(metric))
    return df.withColumn(name, F.rank().over(w).cast("bigint"))


def growth_rank(medians: DataFrame, group: str, value: str, lag: int = 12) -> DataFrame:
    """Growth of each group's median over ``lag`` rows of its series, ranked within the month.

    This is growth of the median, not a median of growth. Rows without growth are dropped
    before ranking. Adds ``growth`` and ``yoy_rank``.
    """
    prior = F.lag(value, lag).over(series_window(group))
    grown = medians.select(group, "month", value, relative_change(value, prior).alias("growth"))
    return rank_within_period(grown.where(F.col("growth").isNotNull()), "growth", "month", "yoy_rank")


def metro_growth_rank(medians: DataFrame, lag: int = 12) -> DataFrame:
    """Growth and rank of each metro's median, as ``metro_yoy`` and ``yoy_rank``."""
    return growth_rank(medians, "metro", "metro_median", lag).withColumnRenamed("growth", "metro_yoy")
