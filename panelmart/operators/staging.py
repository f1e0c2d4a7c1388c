"""Staging: the quality floor and the focus-geography flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.config import DEFAULT_CONFIG, PanelConfig
from panelmart.functions.columns import prefix_match

STAGED_COLUMNS = (
    "zip_code",
    "state",
    "metro",
    "county",
    "month",
    "value",
    "is_focus_state",
    "is_focus_metro",
)


def apply_floor(df: DataFrame, floor: float = 10000.0, value: str = "value") -> DataFrame:
    """Keep values strictly above the floor; NULLs go too. Runs before every window and median,
    so it also leaves gaps inside series."""
    return df.where(F.col(value) > F.lit(float(floor)))


def flag_geography(df: DataFrame, state: str, metro_prefix: str) -> DataFrame:
    """Three-valued flags: the state by equality, the metro by case-sensitive prefix.

    A NULL state or metro gives a NULL flag, which cohort filters treat as "not in it".
    """
    return df.withColumns(
        {
            "is_focus_state": F.col("state") == F.lit(state),
            "is_focus_metro": prefix_match("metro", metro_prefix),
        }
    )


def stage(panel: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG, keep: Sequence[str] = ()) -> DataFrame:
    """The staged panel: floor, then flags, then the columns in ``keep``. Lazy; the floor is pushed
    to the scan when it can be."""
    floored = apply_floor(panel, cfg.floor)
    return flag_geography(floored, cfg.focus_state, cfg.focus_prefix).select(*STAGED_COLUMNS, *keep)


def floor_audit(panel: DataFrame, floor: float = 10000.0) -> DataFrame:
    """One row: how many panel rows the floor will drop and their share of all rows.

    The share divides by every row, not by the dropped ones; it is NULL for an empty panel.
    """
    agg = panel.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("value") <= F.lit(float(floor))).alias("dropped_rows"),
    )
    return agg.select(
        F.lit(float(floor)).alias("floor"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("dropped_rows").cast("bigint").alias("dropped_rows"),
        F.try_divide(
            F.col("dropped_rows").cast("double"), F.col("total_rows").cast("double")
        ).alias("drop_share"),
    )
