"""Inputs every job starts from: the raw tables and the lazy plans derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.config import DEFAULT_CONFIG, PanelConfig
from panelmart.operators import benchmark as bm
from panelmart.operators import growth as gr
from panelmart.operators import insights as ins
from panelmart.operators import peers
from panelmart.operators import reshape as rs
from panelmart.operators import spread as sp
from panelmart.operators.staging import stage
from panelmart.sources import extracts as ex
from panelmart.sources.tables import run_dir
from panelmart.sources.wide import (
    CUTS_TABLE,
    LIST_TABLE,
    SALE_TABLE,
    WIDE_TABLES,
    ZIP_TABLE,
    read_table,
)

GROWTH_EXTRACT_COLUMNS = tuple(f.name for f in ex.GROWTH_EXTRACT_SCHEMA.fields)


def out_root(spark: SparkSession, source_dir: str, out_dir: str | None, job: str | None = None) -> str:
    """``out_dir`` when given; otherwise a folder per input directory and job in the warehouse,
    so one job's outputs never replace files another job's result is still reading."""
    if out_dir:
        return out_dir
    root = run_dir(spark, source_dir)
    return f"{root}/{job}" if job else root


def zip_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ZIP_TABLE)


def wide_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in WIDE_TABLES}


def panel_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return rs.zip_panel(zip_wide(spark, source_dir))


def staged_of(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    return stage(panel_of(spark, source_dir), cfg)


def growth_of(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    return gr.growth_mart(staged_of(spark, source_dir, cfg), cfg)


def growth_where(staged: DataFrame, condition, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Growth mart rows matching ``condition``, computing windows only for the zips that have
    such a row.

    Every row of those zips stays in the windows, so lags and means equal the full mart's;
    other zips are dropped before the shuffle. The zip list is small next to the panel, so the
    planner can broadcast it and the filter runs inside the scan tasks.
    """
    zips = staged.where(condition).select("zip_code").distinct()
    subset = staged.join(zips, "zip_code", "left_semi")
    return gr.growth_mart(subset, cfg).where(condition)


def metro_long_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return rs.metro_panels(
        read_table(spark, source_dir, SALE_TABLE),
        read_table(spark, source_dir, LIST_TABLE),
        read_table(spark, source_dir, CUTS_TABLE),
    )


def focus_state_rows(growth: DataFrame) -> DataFrame:
    """The growth mart's focus-state rows in the slim extract column set (NULL flag = not in it)."""
    return growth.where(F.coalesce(F.col("is_focus_state"), F.lit(False))).select(*GROWTH_EXTRACT_COLUMNS)


def focus_state_extract_rows(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The focus-state extract straight from the raw tables, windowing only focus-state zips."""
    staged = staged_of(spark, source_dir, cfg)
    return focus_state_rows(growth_where(staged, F.coalesce(F.col("is_focus_state"), F.lit(False)), cfg))


def benchmark_of(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, method: str = "approx"
) -> DataFrame:
    return bm.benchmark_mart(staged_of(spark, source_dir, cfg), cfg, method, zip_counts_of(spark, source_dir, cfg))


def spread_of(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    return sp.spread_mart(metro_long_of(spark, source_dir), [cfg.focus_metro_name, cfg.national_name])


def county_growth_of(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    return ins.county_growth(staged_of(spark, source_dir, cfg), cfg.lag, "approx", cfg.median_accuracy)


def zip_counts_of(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    return peers.metro_zip_counts(zip_wide(spark, source_dir), cfg.floor)


def top_of(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    return peers.top_groups(zip_counts_of(spark, source_dir, cfg), cfg.top_n)
