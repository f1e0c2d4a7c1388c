"""Named jobs. Each takes a Spark session and the directory holding the raw tables, builds its
plan from those tables and returns the result as a DataFrame.

Jobs that store something write under ``out_dir`` (default: a folder per input directory
inside the session's warehouse) and replace earlier outputs whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.config import DEFAULT_CONFIG, PanelConfig
from panelmart.operators import benchmark as bm
from panelmart.operators import forecast as fc
from panelmart.operators import growth as gr
from panelmart.operators import insights as ins
from panelmart.operators import peers
from panelmart.operators import pressure as pr
from panelmart.operators import quality as qa
from panelmart.operators import reshape as rs
from panelmart.operators import revisions as rv
from panelmart.operators import spread as sp
from panelmart.operators import trends as tr
from panelmart.operators.medians import group_medians
from panelmart.operators.staging import floor_audit as _floor_audit
from panelmart.plans import publish, refresh
from panelmart.plans.growth_refresh import refresh_growth
from panelmart.plans.inputs import (
    benchmark_of,
    focus_state_extract_rows,
    growth_where,
    county_growth_of,
    growth_of,
    metro_long_of,
    out_root,
    panel_of,
    spread_of,
    staged_of,
    top_of,
    wide_tables,
    zip_counts_of,
    zip_wide,
)
from panelmart.sources import extracts as ex
from panelmart.sources.tables import join, materialize
from panelmart.sources.wide import (
    COUNTY_TABLE,
    CUTS_TABLE,
    LIST_TABLE,
    SALE_TABLE,
    ZIP_TABLE,
    read_table,
    table_path,
)
from panelmart.streaming import release_of_files, run_panel_stream

# ---------------------------------------------------------------- ingest and profiling


def zip_panel_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpivot the wide zip file into the long zip panel and store it, replacing the old one."""
    path = join(out_root(spark, source_dir, out_dir, "zip_panel_ingest"), "panels", "zip_panel")
    return materialize(panel_of(spark, source_dir), path)


def metro_panels_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpivot the three wide metro files and store one long table per measure."""
    root = out_root(spark, source_dir, out_dir, "metro_panels_ingest")
    wides = {
        rs.METRO_MEASURES[0]: read_table(spark, source_dir, SALE_TABLE),
        rs.METRO_MEASURES[1]: read_table(spark, source_dir, LIST_TABLE),
        rs.METRO_MEASURES[2]: read_table(spark, source_dir, CUTS_TABLE),
    }
    stored = [
        materialize(rs.metro_panel(wide, measure), join(root, "panels", measure))
        for measure, wide in wides.items()
    ]
    return reduce(DataFrame.unionByName, stored)


def wide_header_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every header of the four wide tables classified as id, month or invalid."""
    return rs.header_audit(spark, wide_tables(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions, month columns, cells, empty cells and observations per wide table."""
    return rs.null_profile(wide_tables(spark, source_dir))


def floor_audit(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows the quality floor will drop and their share of the panel."""
    return _floor_audit(panel_of(spark, source_dir), cfg.floor)


def spot_month_read(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Only the chosen month columns of the raw zip file, one row per region and month."""
    return qa.spot_month_read(zip_wide(spark, source_dir), cfg.spot_months)


def period_unpivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four wide tables in one long table keyed by table, region id and month."""
    return rs.period_unpivot(wide_tables(spark, source_dir))


def panel_table_roundtrip(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the zip panel as a table and read it back; a rerun leaves one copy."""
    path = join(out_root(spark, source_dir, out_dir, "panel_table_roundtrip"), "tables", "zip_panel")
    return materialize(panel_of(spark, source_dir), path)


# ---------------------------------------------------------------- staging and growth


def staged_panel(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The zip panel after the floor, with focus-state and focus-metro flags."""
    return staged_of(spark, source_dir, cfg)


def zip_growth_mart(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Per zip and month: prior value, growth, trailing mean and index; stored, replacing the old mart."""
    path = join(out_root(spark, source_dir, out_dir, "zip_growth_mart"), "marts", "zip_growth")
    return materialize(growth_of(spark, source_dir, cfg), path)


def yoy_growth_calendar(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Growth against the same calendar month a year earlier."""
    return gr.yoy_growth_calendar(staged_of(spark, source_dir, cfg), cfg.lag)


def step_change(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One-step relative change of every zip's value, all states."""
    out = gr.step_change(staged_of(spark, source_dir, cfg), "zip_code", "value")
    return out.select("zip_code", "state", "month", "value", "prev_value", "mom_change")


def latest_period(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The growth mart's rows for its latest month (or ``cfg.as_of``)."""
    return ins.latest_period(growth_of(spark, source_dir, cfg), cfg.as_of)


def area_select(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One county's growth rows, keyed by state and county name."""
    staged = staged_of(spark, source_dir, cfg)
    area = (F.col("state") == F.lit(cfg.area_state)) & (F.col("county") == F.lit(cfg.area_county))
    return growth_where(staged, area, cfg)


# ---------------------------------------------------------------- medians and peers


def cohort_medians(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate focus-metro, focus-state and national medians per month, in one pass."""
    return bm.cohort_medians(staged_of(spark, source_dir, cfg), "approx", cfg.median_accuracy)


def cohort_medians_exact(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact lower medians of the three cohorts per month."""
    return bm.cohort_medians(staged_of(spark, source_dir, cfg), "exact").select(
        "month", *bm.COHORTS
    )


def metro_zip_counts(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct zips per metro over all history after the floor."""
    return zip_counts_of(spark, source_dir, cfg)


def top_metros_by_zips(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The top-N metros by distinct zip count, ranked 1..N."""
    return top_of(spark, source_dir, cfg)


def metro_monthly_medians(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median per top metro and month, with the exact row count."""
    staged = staged_of(spark, source_dir, cfg)
    return peers.metro_monthly_medians(staged, top_of(spark, source_dir, cfg), "approx", cfg.median_accuracy)


def _growth_rank(spark: SparkSession, source_dir: str, cfg: PanelConfig, method: str) -> DataFrame:
    staged = staged_of(spark, source_dir, cfg)
    medians = peers.metro_monthly_medians(staged, top_of(spark, source_dir, cfg), method, cfg.median_accuracy)
    return peers.metro_growth_rank(medians, cfg.lag)


def metro_growth_rank(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Growth of each top metro's median and its rank within the month."""
    return _growth_rank(spark, source_dir, cfg, "approx")


def metro_growth_rank_exact(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """As ``metro_growth_rank`` on exact metro medians."""
    return _growth_rank(spark, source_dir, cfg, "exact")


def metro_benchmark_mart(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """The monthly benchmark, stored, replacing the previous one."""
    path = join(out_root(spark, source_dir, out_dir, "metro_benchmark_mart"), "marts", "benchmark")
    return materialize(benchmark_of(spark, source_dir, cfg), path)


def metro_benchmark_mart_exact(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The monthly benchmark with every median exact."""
    return benchmark_of(spark, source_dir, cfg, "exact")


def exact_spot_medians(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact interpolated national medians of raw values for the spot months."""
    return qa.exact_spot_medians(zip_wide(spark, source_dir), cfg.spot_months, cfg.floor)


def median_reconciliation(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spot-month exact medians against the benchmark's national median, to the tolerance."""
    exact = qa.exact_spot_medians(zip_wide(spark, source_dir), cfg.spot_months, cfg.floor)
    return qa.reconcile_medians(exact, benchmark_of(spark, source_dir, cfg), cfg.tolerance)


def median_accuracy_audit(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate benchmark medians against exact ones for every month and cohort."""
    staged = staged_of(spark, source_dir, cfg)
    approx = bm.benchmark_mart(staged, cfg, "approx", zip_counts_of(spark, source_dir, cfg))
    exact = bm.cohort_medians(staged, "exact")
    return qa.median_accuracy_audit(approx, exact, bm.COHORTS, cfg.tolerance)


# ---------------------------------------------------------------- metro series


def metro_series_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale, list and price-cut series of every metro aligned on metro and month."""
    return sp.spread_table(metro_long_of(spark, source_dir))


def spread_mart(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """The focus metro's and the nation's aligned series, stored, replacing the old mart."""
    path = join(out_root(spark, source_dir, out_dir, "spread_mart"), "marts", "spread")
    return materialize(spread_of(spark, source_dir, cfg), path)


def price_cut_gap(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Focus minus national price-cut share, in percentage points, per month."""
    cuts = rs.metro_panel(read_table(spark, source_dir, CUTS_TABLE), "price_cut_share")
    return sp.price_cut_gap(cuts, cfg.focus_metro_name, cfg.national_name)


# ---------------------------------------------------------------- extracts


def _extract(df: DataFrame, path: str, schema, order_by) -> DataFrame:
    ex.export_csv(df, path, order_by)
    return ex.read_extract(df.sparkSession, path, schema)


def focus_state_extract(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Export the growth mart's focus-state rows as CSV ordered by zip and month."""
    path = join(out_root(spark, source_dir, out_dir, "focus_state_extract"), "extracts", "focus_state")
    rows = focus_state_extract_rows(spark, source_dir, cfg)
    return _extract(rows, path, ex.GROWTH_EXTRACT_SCHEMA, ["zip_code", "month"])


def benchmark_extract(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Export the whole benchmark mart as CSV ordered by month."""
    path = join(out_root(spark, source_dir, out_dir, "benchmark_extract"), "extracts", "benchmark")
    return _extract(benchmark_of(spark, source_dir, cfg), path, ex.BENCHMARK_SCHEMA, ["month"])


def spread_extract(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Export the whole spread mart as CSV ordered by metro and month."""
    path = join(out_root(spark, source_dir, out_dir, "spread_extract"), "extracts", "spread")
    return _extract(spread_of(spark, source_dir, cfg), path, ex.SPREAD_SCHEMA, ["metro", "month"])


def extract_readback(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Write the focus-state extract, then read it back with declared types."""
    path = join(out_root(spark, source_dir, out_dir, "extract_readback"), "extracts", "focus_state_readback")
    ex.export_csv(focus_state_extract_rows(spark, source_dir, cfg), path, ["zip_code", "month"])
    return ex.read_extract(spark, path, ex.GROWTH_EXTRACT_SCHEMA)


def swing_outliers(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Focus-state rows that moved more than the swing limit in one step, exported as CSV."""
    root = out_root(spark, source_dir, out_dir, "swing_outliers")
    extract = focus_state_extract_rows(spark, source_dir, cfg)
    swings = qa.find_swings(extract, cfg.swing_limit)
    path = join(root, "extracts", "outliers")
    ex.export_csv(swings, path, ["zip_code", "month"])
    return ex.read_extract(spark, path, swings.schema)


def county_enrichment(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Focus-state extract rows with county label and core-county flag, exported as CSV."""
    root = out_root(spark, source_dir, out_dir, "county_enrichment")
    extract = focus_state_extract_rows(spark, source_dir, cfg)
    enriched = ins.enrich_counties(extract, read_table(spark, source_dir, COUNTY_TABLE))
    path = join(root, "extracts", "enriched")
    ex.export_csv(enriched, path, ["zip_code", "month"])
    return ex.read_extract(spark, path, enriched.schema)


def row_count_check(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Each exported extract's record count against its mart's row count."""
    built = refresh.build_marts_and_extracts(spark, source_dir, out_root(spark, source_dir, out_dir, "row_count_check"), cfg)
    return qa.row_count_checks(built.count_pairs()).select("extract", "actual", "expected", "status")


def extract_validation(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Validate the extracts against the marts and the raw file in one report."""
    root = out_root(spark, source_dir, out_dir, "extract_validation")
    built = refresh.build_marts_and_extracts(spark, source_dir, root, cfg)
    return refresh.validate(spark, source_dir, root, built, cfg, fail_on_error=False)


def full_refresh(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Rebuild panels, marts, extracts and the validation report from the raw tables."""
    return refresh.run(spark, source_dir, out_root(spark, source_dir, out_dir, "full_refresh"), cfg, fail_on_error=False)


# ---------------------------------------------------------------- dashboard datasets


def benchmark_long(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The benchmark's three medians as long month, geography, value rows."""
    return rs.benchmark_long(benchmark_of(spark, source_dir, cfg))


def indexed_trend(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Focus-metro and national medians rebased to 100 at their first month."""
    long = rs.benchmark_long(benchmark_of(spark, source_dir, cfg))
    return ins.indexed_trend(long, ["focus_median", "national_median"])


def county_growth(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly median per focus-metro county and its growth."""
    return county_growth_of(spark, source_dir, cfg)


def county_growth_exact(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """As ``county_growth`` on exact lower medians."""
    return ins.county_growth(staged_of(spark, source_dir, cfg), cfg.lag, "exact")


def state_growth_rank(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Growth of each state's exact median value and its rank among all states within the month."""
    medians = group_medians(
        staged_of(spark, source_dir, cfg), ["state", "month"], method="exact", name="state_median", few_groups=True
    )
    return peers.growth_rank(medians, "state", "state_median", cfg.lag).withColumnsRenamed({"growth": "state_yoy"})


def county_off_peak(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each focus-metro county's latest median against its all-time peak, worst first."""
    return ins.off_peak(county_growth_of(spark, source_dir, cfg))


def kpi_snapshot(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Latest-month headline figures and one county's distance from its peak.

    The staged panel is stored first, so the wide file is unpivoted once for all figures.
    """
    root = out_root(spark, source_dir, out_dir, "kpi_snapshot")
    staged = materialize(staged_of(spark, source_dir, cfg), join(root, "kpi_staged"))
    benchmark = bm.benchmark_mart(staged, cfg, sizes=zip_counts_of(spark, source_dir, cfg))
    peaks = ins.off_peak(ins.county_growth(staged, cfg.lag, "approx", cfg.median_accuracy))
    return ins.kpi_snapshot(benchmark, peaks, cfg.area_state, cfg.area_county, cfg.top_n)


def latest_zip_growth_map(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each focus-metro zip's value, growth and county label in the latest month."""
    focus = growth_where(staged_of(spark, source_dir, cfg), F.col("is_focus_metro"), cfg)
    return ins.latest_growth_by_zip(focus, read_table(spark, source_dir, COUNTY_TABLE))


def zip_growth_multiple(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per focus-metro zip: base-month value, latest value and their multiple."""
    return ins.growth_multiple(staged_of(spark, source_dir, cfg), cfg.base_month, cfg.as_of)


def multiple_by_tier(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean growth multiple by starting-price tier, with tripled and quadrupled counts."""
    multiples = ins.growth_multiple(staged_of(spark, source_dir, cfg), cfg.base_month, cfg.as_of)
    return ins.multiple_by_tier(multiples, cfg.tier_edges, cfg.multiple_thresholds)


def focus_coverage(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct counties and zips of the focus metro, and its first and last month."""
    return ins.coverage_summary(staged_of(spark, source_dir, cfg))


def dashboard_extracts(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Write the six dashboard datasets as CSV in one run; returns each dataset's record count."""
    return refresh.write_dashboard(spark, source_dir, out_root(spark, source_dir, out_dir, "dashboard_extracts"), cfg)


def area_highlight(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """One county followed through the zip map, the growth multiples and the distances from peak."""
    root = out_root(spark, source_dir, out_dir, "area_highlight")
    focus = materialize(staged_of(spark, source_dir, cfg).where("is_focus_metro"), join(root, "focus"))
    return ins.area_highlight(
        ins.latest_period(gr.growth_mart(focus, cfg)),
        ins.growth_multiple(focus, cfg.base_month, cfg.as_of, keep=("state", "county")),
        ins.off_peak(ins.county_growth(focus, cfg.lag, "exact")),
        {"state": cfg.area_state, "county": cfg.area_county},
    )


def correction_spread(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month, how many core and outer focus-metro counties are below their peak or falling."""
    series = county_growth_exact(spark, source_dir, cfg)
    return ins.correction_spread(series, read_table(spark, source_dir, COUNTY_TABLE), cfg.focus_state)


def metro_seller_pressure(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Every metro's value growth beside its sale-to-list ratio and price-cut gap to the nation.

    Metro names that found no partner in the other source are stored as ``unpaired_metros``.
    """
    root = join(out_root(spark, source_dir, out_dir, "metro_seller_pressure"), "pressure")
    staged = staged_of(spark, source_dir, cfg).where("metro is not null")
    medians = group_medians(staged, ["metro", "month"], method="exact", name="metro_median")
    medians = materialize(medians, join(root, "metro_medians"))
    series = materialize(metro_series_alignment(spark, source_dir), join(root, "metro_series"))
    names = series.where("metro is not null").select(F.col("metro").alias("metro_name")).distinct()
    pairs = materialize(pr.pair_metros(medians.select("metro").distinct(), names), join(root, "metro_pairs"))
    metros = names.where(F.col("metro_name") != cfg.national_name)
    materialize(pr.unpaired_names(pairs, metros), join(root, "unpaired_metros"))
    return pr.seller_pressure(medians, series, pairs, cfg.national_name, cfg.lag)


def matched_trend(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Per cohort and month, the trend of zips observed in consecutive months beside the median's."""
    root = out_root(spark, source_dir, out_dir, "matched_trend")
    staged = materialize(staged_of(spark, source_dir, cfg), join(root, "trend_staged"))
    return tr.matched_trend(staged, bm.cohort_medians(staged, "exact"))


def metro_downturns(spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every downturn of every metro's median value: peak, trough, depth, length and recovery."""
    staged = staged_of(spark, source_dir, cfg).where("metro is not null")
    return tr.downturns(group_medians(staged, ["metro", "month"], method="exact", name="metro_median"))


def price_cut_lead(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """How a metro's price-cut gap to the nation relates to its value growth 0 to 24 months later."""
    root = out_root(spark, source_dir, out_dir, "price_cut_lead")
    pressure = materialize(metro_seller_pressure(spark, source_dir, cfg, root), join(root, "seller_pressure"))
    return tr.lead_relation(pressure, "metro", "cut_gap_pp", "metro_yoy").withColumnsRenamed({"keys": "metros", "slope": "growth_per_point"})


def value_forecast(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Every zip's value for the next twelve months, and the same from a year earlier beside what came."""
    root = out_root(spark, source_dir, out_dir, "value_forecast")
    staged = materialize(staged_of(spark, source_dir, cfg), join(root, "forecast_staged"))
    return fc.value_forecast(staged, staged.agg(F.max("month")).first()[0])


def release_revisions(spark: SparkSession, source_dir: str, earlier: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Per month, the values that the zip file revised, added and withdrew since ``earlier``.

    The changed cells themselves are stored as ``changed_cells``.
    """
    root = out_root(spark, source_dir, out_dir, "release_revisions")
    cells = rv.compare_cells(zip_wide(spark, source_dir), earlier)
    materialize(cells.where("change <> 'unchanged'"), join(root, "changed_cells"))
    return rv.revision_summary(cells)


def incremental_refresh(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Bring the growth mart that earlier calls stored to the current zip file, redoing only changed zips."""
    root = join(out_root(spark, source_dir, out_dir, "incremental_refresh"), "zip_growth")
    return refresh_growth(zip_wide(spark, source_dir), root, cfg)


def published_marts(
    spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULT_CONFIG, out_dir: str | None = None, database: str | None = None
) -> DataFrame:
    """Publish the long tables, the staged view and the marts by name; list their rows and months.

    Tables of these names in ``database`` (default: the session's current one) are replaced.
    """
    return publish.publish(spark, source_dir, out_root(spark, source_dir, out_dir, "published_marts"), cfg, database)


# ---------------------------------------------------------------- streaming


def zip_panel_stream_ingest(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Build the zip panel from the zip table read as a stream; a rerun resumes from its checkpoint.

    The checkpoint sits next to the sink in the output folder, so both survive the session
    and a later run, in any session, continues where the last one stopped. Files may be added
    between runs; if a file read before is gone or changed, the table is a new release, which
    starts a new sink.
    """
    source = table_path(source_dir, ZIP_TABLE)
    root = join(out_root(spark, source_dir, out_dir, "zip_panel_stream_ingest"), "stream")
    root = join(root, f"release={release_of_files(spark, source, join(root, 'files'))}")
    return run_panel_stream(
        spark,
        source,
        join(root, "zip_panel"),
        join(root, "zip_panel_checkpoint"),
        max_files_per_trigger,
    )
