"""Extract round trips, stored tables, the refresh report and the streaming ingest."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.csv as pa_csv
import pyarrow.parquet as pq
import pytest

from compare import diff_rows
from panelmart.operators import reshape as rs
from panelmart.plans import jobs, refresh
from panelmart.sources.tables import materialize
from panelmart.streaming import run_panel_stream


def test_materialize_replaces_whole(spark, scratch):
    path = os.path.join(scratch, "stored")
    materialize(spark.range(10), path)
    again = materialize(spark.range(5), path)
    assert again.count() == 5


def test_panel_roundtrip_is_idempotent(spark, sf001, scratch):
    out = os.path.join(scratch, "roundtrip")
    first = jobs.panel_table_roundtrip(spark, sf001, out_dir=out).count()
    second = jobs.panel_table_roundtrip(spark, sf001, out_dir=out)
    assert second.count() == first == jobs.panel_of(spark, sf001).count()
    assert dict(second.dtypes)["month"] == "date"


def test_full_refresh_writes_every_output_and_reruns_cleanly(spark, sf01, scratch):
    out = os.path.join(scratch, "refresh")
    first = refresh.run(spark, sf01, out, fail_on_error=False).collect()
    checks = {r.check: r for r in first}
    assert set(checks) == {
        "rows_growth", "rows_benchmark", "rows_spread",
        "median_2010-06-30", "median_2020-06-30", "median_2026-06-30",
        "swings", "core_counties",
    }
    for name in ("rows_growth", "rows_benchmark", "rows_spread"):
        assert checks[name].status == "PASS"
    assert checks["swings"].status in ("PASS", "FLAG")
    for sub in ("panels/zip_panel", "marts/zip_growth", "marts/benchmark", "marts/spread",
                "extracts/focus_state", "extracts/benchmark", "extracts/spread",
                "extracts/outliers", "extracts/enriched", "report"):
        assert os.path.exists(os.path.join(out, sub, "_SUCCESS")), sub
    again = refresh.run(spark, sf01, out, fail_on_error=False)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))


def test_corrupted_extract_fails_the_row_count(spark, sf001, scratch):
    out = os.path.join(scratch, "corrupt")
    built = refresh.build_marts_and_extracts(spark, sf001, out)
    # Made-up damage: drop one part file of the growth extract.
    parts = sorted(glob.glob(os.path.join(built.growth_extract, "part-*.csv")))
    parts_with_rows = [p for p in parts if os.path.getsize(p) > 200]
    os.remove(parts_with_rows[0])
    from panelmart.operators import quality as qa

    counts = {r.extract: r.status for r in qa.row_count_checks(built.count_pairs()).collect()}
    assert counts["growth"] == "FAIL"
    with pytest.raises(qa.ValidationFailed):
        refresh.validate(spark, sf001, out, built, fail_on_error=True)
    verdict = spark.read.parquet(os.path.join(out, "report_status")).first()
    assert verdict.status == "FAIL" and "rows_growth" in verdict.failed_checks


def test_stream_ingest_survives_restart_and_cross_batch_copies(spark, sf001, scratch):
    src = tempfile.mkdtemp(prefix="stream-src-", dir=scratch)
    table = pq.read_table(os.path.join(sf001, "zip_home_values.parquet"))
    n = table.num_rows
    # four batches; the first row is copied into the last batch as well
    pieces = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    pieces.append(table.slice(0, 1))
    sink = os.path.join(scratch, "stream-sink")
    checkpoint = os.path.join(scratch, "stream-checkpoint")
    pq.write_table(pieces[0], os.path.join(src, "part-0.parquet"))
    pq.write_table(pieces[1], os.path.join(src, "part-1.parquet"))
    partial = run_panel_stream(spark, src, sink, checkpoint, max_files_per_trigger=1).count()
    assert partial > 0
    pq.write_table(pieces[2], os.path.join(src, "part-2.parquet"))
    pq.write_table(pieces[3], os.path.join(src, "part-3.parquet"))
    final = run_panel_stream(spark, src, sink, checkpoint, max_files_per_trigger=1)
    expected = rs.zip_panel(spark.read.parquet(os.path.join(sf001, "zip_home_values.parquet")))
    assert not diff_rows([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()])


def test_dashboard_files_hold_what_each_dataset_job_returns(spark, sf01, scratch):
    out = os.path.join(scratch, "dashboard")
    written = {r.dataset: r.records for r in refresh.write_dashboard(spark, sf01, out).collect()}
    expected = {
        "kpi_snapshot": jobs.kpi_snapshot(spark, sf01).count(),
        "zip_map": jobs.latest_zip_growth_map(spark, sf01).count(),
        "county_off_peak": jobs.county_off_peak(spark, sf01).count(),
        "boom_multiples": jobs.zip_growth_multiple(spark, sf01).count(),
        "price_cut_gap": jobs.price_cut_gap(spark, sf01).count(),
        "benchmark_long": jobs.benchmark_long(spark, sf01).count(),
    }
    assert written == expected


def test_stream_job_rerun_resumes_without_duplicates(spark, sf001, scratch):
    out = os.path.join(scratch, "stream-job")
    first = jobs.zip_panel_stream_ingest(spark, sf001, out_dir=out).count()
    second = jobs.zip_panel_stream_ingest(spark, sf001, out_dir=out).count()
    assert first == second == jobs.panel_of(spark, sf001).count()


def _padded_source(spark, sf001, scratch) -> str:
    """The tables with a county and a metro name made up to hold outer spaces and a line break."""
    from pyspark.sql import functions as F

    folder = tempfile.mkdtemp(prefix="padded-", dir=scratch)
    for name in ("metro_sale_prices", "metro_list_prices", "metro_price_cuts", "core_counties", "zip_home_values"):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "zip_home_values":
            odd = F.col("region_id") % 5 == 0
            table = table.withColumns({
                "county_name": F.when(odd, F.concat(F.lit("  "), "county_name", F.lit("\nEast "))).otherwise(F.col("county_name")),
                "metro": F.when(odd, F.concat("metro", F.lit("\n "))).otherwise(F.col("metro")),
            })
        table.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_every_extract_keeps_spaces_and_line_breaks(spark, sf001, scratch):
    source = _padded_source(spark, sf001, scratch)
    mart = jobs.zip_growth_mart(spark, source).where("is_focus_state")
    rows = sorted((r.zip_code, r.month, r.county, r.metro) for r in mart.collect())
    for job in (jobs.focus_state_extract, jobs.county_enrichment, jobs.extract_readback):
        assert sorted((r.zip_code, r.month, r.county, r.metro) for r in job(spark, source).collect()) == rows
    counties = {r[2] for r in rows}
    assert any(c.startswith("  ") and c.endswith("\nEast ") for c in counties if c)
    assert {r.county for r in jobs.swing_outliers(spark, source).collect()} <= counties
    report = {r.check: r for r in jobs.extract_validation(spark, source).collect()}
    assert all(r.status == "PASS" for name, r in report.items() if "row" in name), report


def test_stream_reads_uris_and_replaced_files(spark, sf001, scratch):
    source = tempfile.mkdtemp(prefix="release-", dir=scratch)
    table = pq.read_table(os.path.join(sf001, "zip_home_values.parquet"))
    path = os.path.join(source, "zip_home_values.parquet")
    pq.write_table(table.slice(0, 5), path)
    before = jobs.zip_panel_stream_ingest(spark, source).count()
    pq.write_table(table, path)
    after = jobs.zip_panel_stream_ingest(spark, f"file:{source}").count()
    assert before < after == jobs.zip_panel_ingest(spark, source).count()
    folder = tempfile.mkdtemp(prefix="folder-", dir=scratch)
    spark.read.parquet(path).repartition(3).write.parquet(os.path.join(folder, "zip_home_values.parquet"))
    assert jobs.zip_panel_stream_ingest(spark, f"file:{folder}").count() == after


def test_stream_follows_a_release_written_into_the_same_folder(spark, sf001, scratch):
    source = tempfile.mkdtemp(prefix="folder-release-", dir=scratch)
    path = os.path.join(source, "zip_home_values.parquet")
    wide = spark.read.parquet(os.path.join(sf001, "zip_home_values.parquet"))
    wide.repartition(2).write.parquet(path)
    first = jobs.zip_panel_stream_ingest(spark, source).count()
    # A file more adds its rows to the same release.
    wide.limit(1).selectExpr("-1L AS region_id", "* EXCEPT (region_id)").write.mode("append").parquet(path)
    assert jobs.zip_panel_stream_ingest(spark, source).count() > first
    revised = wide.selectExpr("* EXCEPT (m_2020_01_31)", "m_2020_01_31 * 2 AS m_2020_01_31")
    revised.repartition(2).write.mode("overwrite").parquet(path)
    got = jobs.zip_panel_stream_ingest(spark, source).collect()
    assert not diff_rows([tuple(r) for r in got], [tuple(r) for r in jobs.panel_of(spark, source).collect()])


def test_benchmark_extract_files_are_in_month_order(spark, sf001, scratch):
    out = tempfile.mkdtemp(prefix="bench-", dir=scratch)
    rows = jobs.benchmark_extract(spark, sf001, out_dir=out).collect()
    files = sorted(glob.glob(os.path.join(out, "extracts", "*", "*.csv")))
    months = [line.split(",")[0] for f in files for line in open(f, encoding="utf-8").read().splitlines()[1:]]
    assert months == sorted(months)
    assert months == sorted(str(r.month) for r in rows)
