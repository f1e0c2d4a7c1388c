"""The end-to-end refresh: raw wide tables to panels, marts, extracts and a validation report.

Every stage writes its output whole (overwrite), and later stages read the stored files, so
a rerun after a stop at any point rebuilds the same outputs with nothing partial or doubled
left behind. Run it from the command line::

    python -m panelmart.plans.refresh --source /data/raw --out /data/panelmart
"""

from __future__ import annotations

import argparse
import logging
import sys
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.config import DEFAULT_CONFIG, PanelConfig
from panelmart.functions.periods import ID_COLUMNS, month_columns
from panelmart.operators import benchmark as bm
from panelmart.operators import growth as gr
from panelmart.operators import insights as ins
from panelmart.operators import quality as qa
from panelmart.operators import reshape as rs
from panelmart.operators import spread as sp
from panelmart.operators.staging import stage
from panelmart.plans.inputs import focus_state_rows, growth_where, metro_long_of, staged_of, zip_counts_of, zip_wide
from panelmart.sources import extracts as ex
from panelmart.sources.tables import join, materialize
from panelmart.sources.wide import COUNTY_TABLE, CUTS_TABLE, LIST_TABLE, SALE_TABLE, read_table

log = logging.getLogger(__name__)


@dataclass
class BuiltMarts:
    """Stored marts and the paths of the extracts written from them."""

    root: str
    growth: DataFrame
    benchmark: DataFrame
    spread: DataFrame

    @property
    def growth_extract(self) -> str:
        return join(self.root, "extracts", "focus_state")

    @property
    def benchmark_extract(self) -> str:
        return join(self.root, "extracts", "benchmark")

    @property
    def spread_extract(self) -> str:
        return join(self.root, "extracts", "spread")

    def count_pairs(self) -> list[tuple[str, DataFrame, DataFrame]]:
        spark = self.growth.sparkSession
        return [
            ("growth", ex.read_extract(spark, self.growth_extract, ex.GROWTH_EXTRACT_SCHEMA), focus_state_rows(self.growth)),
            ("benchmark", ex.read_extract(spark, self.benchmark_extract, ex.BENCHMARK_SCHEMA), self.benchmark),
            ("spread", ex.read_extract(spark, self.spread_extract, ex.SPREAD_SCHEMA), self.spread),
        ]


def store_panel_and_growth(
    spark: SparkSession, source_dir: str, root: str, cfg: PanelConfig = DEFAULT_CONFIG, task_rows: int = 500_000
) -> tuple[DataFrame, DataFrame]:
    """Write the long zip panel and the growth mart; return the stored frames.

    Both come from the same regions, which are shuffled once, while they are still one row each,
    and kept until both are written. A task writes about ``task_rows`` rows or more.
    """
    wide = zip_wide(spark, source_dir)
    months = month_columns(wide.columns, ID_COLUMNS, "zip table")
    regions = rs.zip_regions(wide).persist()
    try:
        tasks = max(spark.sparkContext.defaultParallelism, regions.count() * len(months) // task_rows)
        panel = rs.unpack_periods(regions, ["zip_code", "state", "metro", "county"], months)
        growth = gr.growth_mart(stage(panel, cfg), cfg)
        stored = materialize(panel.coalesce(tasks), join(root, "panels", "zip_panel"))
        return stored, materialize(growth.coalesce(tasks), join(root, "marts", "zip_growth"))
    finally:
        regions.unpersist()


def build_marts_and_extracts(
    spark: SparkSession,
    source_dir: str,
    root: str,
    cfg: PanelConfig = DEFAULT_CONFIG,
    metro_long: DataFrame | None = None,
) -> BuiltMarts:
    """Write the zip panel, the growth, benchmark and spread marts, then their three CSV extracts.

    The metro series feed one small mart, so without a metro table they are read from the raw
    files directly.
    """
    panel, growth = store_panel_and_growth(spark, source_dir, root, cfg)
    staged = stage(panel, cfg)
    if metro_long is None:
        metro_long = metro_long_of(spark, source_dir)
    # The stored panel is cheap to read again, so the cohorts are counted exactly: counts are far
    # fewer than the values that sketches of this many months carry.
    medians = bm.cohort_medians(staged, "exact", is_stored=True)
    benchmark = materialize(
        bm.benchmark_mart(staged, cfg, sizes=zip_counts_of(spark, source_dir, cfg), medians=medians), join(root, "marts", "benchmark")
    )
    spread = materialize(
        sp.spread_mart(metro_long, [cfg.focus_metro_name, cfg.national_name]), join(root, "marts", "spread")
    )
    built = BuiltMarts(root, growth, benchmark, spread)
    ex.export_csv(focus_state_rows(growth), built.growth_extract, ["zip_code", "month"])
    ex.export_csv(benchmark, built.benchmark_extract, ["month"])
    ex.export_csv(spread, built.spread_extract, ["metro", "month"])
    return built


def validate(
    spark: SparkSession,
    source_dir: str,
    root: str,
    built: BuiltMarts,
    cfg: PanelConfig = DEFAULT_CONFIG,
    fail_on_error: bool = True,
) -> DataFrame:
    """Row counts, median reconciliation against the raw file, swings and county enrichment.

    The swing rows and the county-enriched extract are written next to the other extracts.
    The report is stored with a one-row ``report_status`` verdict (PASS or FAIL and the failed
    checks); a FAIL raises when ``fail_on_error`` is set and is logged otherwise.
    """
    counts = qa.report_rows_from_counts(qa.row_count_checks(built.count_pairs()))
    exact = qa.exact_spot_medians(zip_wide(spark, source_dir), cfg.spot_months, cfg.floor)
    medians = qa.report_rows_from_medians(qa.reconcile_medians(exact, built.benchmark, cfg.tolerance))

    # Placed and sorted once, for the swings' windows and for both files' order.
    extract = ex.read_extract(spark, built.growth_extract, ex.GROWTH_EXTRACT_SCHEMA)
    files = max(1, len(extract.inputFiles()))
    extract = extract.repartitionByRange(files, "zip_code").sortWithinPartitions("zip_code", "month").persist()
    try:
        swings = qa.find_swings(extract, cfg.swing_limit)
        swings_path = join(root, "extracts", "outliers")
        ex.export_csv(swings, swings_path, ["zip_code", "month"])
        enriched = ins.enrich_counties(extract, read_table(spark, source_dir, COUNTY_TABLE))
        enriched_path = join(root, "extracts", "enriched")
        ex.export_csv(enriched, enriched_path, ["zip_code", "month"])
    finally:
        extract.unpersist()
    swings_back = ex.read_extract(spark, swings_path, swings.schema)
    enriched_back = ex.read_extract(spark, enriched_path, enriched.schema)

    report = qa.quality_report(
        [counts, medians, qa.swing_check(swings_back, cfg.swing_limit), qa.core_county_check(enriched_back)]
    )
    report = materialize(report, join(root, "report"))
    # One-row verdict next to the report, replaced on every run, for schedulers to poll.
    status = report.agg(
        F.when(F.count_if(F.col("status") == "FAIL") > 0, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
        F.sort_array(F.collect_set(F.when(F.col("status") == "FAIL", F.col("check")))).alias("failed_checks"),
    )
    materialize(status, join(root, "report_status"))
    failed = qa.failed_checks(report)
    if failed:
        if fail_on_error:
            raise qa.ValidationFailed(f"checks failed: {', '.join(failed)}")
        log.error("validation checks failed: %s", ", ".join(failed))
    return report


def ingest_metro_panels(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Write one long table per metro measure; return them as one stored frame."""
    wides = {
        rs.METRO_MEASURES[0]: read_table(spark, source_dir, SALE_TABLE),
        rs.METRO_MEASURES[1]: read_table(spark, source_dir, LIST_TABLE),
        rs.METRO_MEASURES[2]: read_table(spark, source_dir, CUTS_TABLE),
    }
    metro = [materialize(rs.metro_panel(w, m), join(root, "panels", m)) for m, w in wides.items()]
    return reduce(DataFrame.unionByName, metro)


def run(
    spark: SparkSession,
    source_dir: str,
    root: str,
    cfg: PanelConfig = DEFAULT_CONFIG,
    fail_on_error: bool = True,
) -> DataFrame:
    """Every stage in order: panels, staging, marts, extracts, validation."""
    metro_long = ingest_metro_panels(spark, source_dir, root)
    built = build_marts_and_extracts(spark, source_dir, root, cfg, metro_long=metro_long)
    return validate(spark, source_dir, root, built, cfg, fail_on_error)


def write_dashboard(
    spark: SparkSession, source_dir: str, root: str, cfg: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The six dashboard datasets as CSV: KPIs, zip map, county off-peak, boom multiples,
    price-cut gap and the long benchmark. Returns ``dataset, records`` read back from the files.

    The staged panel feeds every dataset, so it is stored once and each write scans it.
    """
    staged = materialize(staged_of(spark, source_dir, cfg), join(root, "dashboard", "_staged"))
    benchmark = materialize(bm.benchmark_mart(staged, cfg, sizes=zip_counts_of(spark, source_dir, cfg)), join(root, "dashboard", "_benchmark"))
    growth = growth_where(staged, F.coalesce(F.col("is_focus_metro"), F.lit(False)), cfg)
    peaks = materialize(
        ins.off_peak(ins.county_growth(staged, cfg.lag, "approx", cfg.median_accuracy)),
        join(root, "dashboard", "_county_off_peak"),
    )
    lookup = read_table(spark, source_dir, COUNTY_TABLE)
    cuts = rs.metro_panel(read_table(spark, source_dir, CUTS_TABLE), "price_cut_share")
    datasets = {
        "kpi_snapshot": (ins.kpi_snapshot(benchmark, peaks, cfg.area_state, cfg.area_county, cfg.top_n), ["month"]),
        "zip_map": (ins.latest_growth_by_zip(growth, lookup), ["zip_code"]),
        "county_off_peak": (peaks, ["off_peak", "state", "county"]),
        "boom_multiples": (ins.growth_multiple(staged, cfg.base_month, cfg.as_of), ["zip_code"]),
        "price_cut_gap": (sp.price_cut_gap(cuts, cfg.focus_metro_name, cfg.national_name), ["month"]),
        "benchmark_long": (rs.benchmark_long(benchmark), ["geography", "month"]),
    }
    counts = []
    for name, (df, order) in datasets.items():
        path = join(root, "dashboard", name)
        ex.export_csv(df, path, order)
        back = ex.read_extract(spark, path, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).cast("bigint").alias("records")).select(
            F.lit(name).alias("dataset"), F.lit(path).alias("path"), "records"
        ))
    return reduce(DataFrame.unionByName, counts)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Rebuild panels, marts, extracts and the report.")
    parser.add_argument("--source", required=True, help="directory holding the raw wide tables")
    parser.add_argument("--out", required=True, help="directory for stored tables and extracts")
    parser.add_argument("--focus-state", default=DEFAULT_CONFIG.focus_state)
    parser.add_argument("--focus-prefix", default=DEFAULT_CONFIG.focus_prefix)
    parser.add_argument("--focus-metro-name", default=DEFAULT_CONFIG.focus_metro_name)
    parser.add_argument("--national-name", default=DEFAULT_CONFIG.national_name)
    args = parser.parse_args(argv)
    cfg = DEFAULT_CONFIG.with_(
        focus_state=args.focus_state,
        focus_prefix=args.focus_prefix,
        focus_metro_name=args.focus_metro_name,
        national_name=args.national_name,
    )
    spark = SparkSession.builder.appName("panelmart-refresh").getOrCreate()
    try:
        report = run(spark, args.source, args.out, cfg, fail_on_error=False)
        report.orderBy("check").show(truncate=False)
        return 1 if qa.failed_checks(report) else 0
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
