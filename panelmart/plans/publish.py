"""Long tables, the staged view and the marts under names that SQL users can query."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.config import PanelConfig
from panelmart.operators import benchmark as bm
from panelmart.operators import growth as gr
from panelmart.operators import reshape as rs
from panelmart.operators import spread as sp
from panelmart.plans.inputs import panel_of, zip_counts_of
from panelmart.sources.tables import join, materialize, publish_table
from panelmart.sources.wide import CUTS_TABLE, LIST_TABLE, SALE_TABLE, read_table

METRO_TABLES = {"sale_price_long": SALE_TABLE, "list_price_long": LIST_TABLE, "price_cut_long": CUTS_TABLE}


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _named(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def create_staged_view(spark: SparkSession, cfg: PanelConfig, database: str | None = None) -> DataFrame:
    """``staged_zips``: the floor and focus flags over ``zip_long``, looked up anew by every query."""
    view = _named("staged_zips", database)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT zip_code, state, metro, county, month, value, "
        f"state = {_text(cfg.focus_state)} AS is_focus_state, startswith(metro, {_text(cfg.focus_prefix)}) AS is_focus_metro "
        f"FROM {_named('zip_long', database)} WHERE value > {float(cfg.floor)!r}D"
    )
    return spark.table(view)


def publish(spark: SparkSession, source_dir: str, root: str, cfg: PanelConfig, database: str | None = None) -> DataFrame:
    """Replace the seven tables and the view, and return each one's rows and months.

    They are made in ``database``, which must exist, or else in the session's current one.

    The list is stored under ``root`` too, so it stays as it was when the next release replaces
    the tables.
    """
    def table(df: DataFrame, name: str) -> DataFrame:
        return publish_table(df, _named(name, database), join(root, "published", name))

    table(panel_of(spark, source_dir), "zip_long")
    series = [
        table(rs.metro_panel(read_table(spark, source_dir, wide), measure), name)
        for (name, wide), measure in zip(METRO_TABLES.items(), rs.METRO_MEASURES)
    ]
    staged = create_staged_view(spark, cfg, database)
    table(gr.growth_mart(staged, cfg), "zip_growth")
    table(bm.benchmark_mart(staged, cfg, sizes=zip_counts_of(spark, source_dir, cfg)), "metro_benchmark")
    table(sp.spread_mart(reduce(DataFrame.unionByName, series), [cfg.focus_metro_name, cfg.national_name]), "spread")
    names = ["zip_long", *METRO_TABLES, "staged_zips", "zip_growth", "metro_benchmark", "spread"]
    listed = [
        spark.table(_named(name, database)).agg(
            F.count(F.lit(1)).alias("row_count"), F.min("month").alias("first_month"), F.max("month").alias("last_month")
        ).select(
            F.lit(name).alias("object_name"), F.lit("view" if name == "staged_zips" else "table").alias("object_type"),
            "row_count", "first_month", "last_month",
        )
        for name in names
    ]
    return materialize(reduce(DataFrame.unionByName, listed), join(root, "published_list"))
