"""Physical plans: shuffles where expected, filters at the scan, no Python in the hot path."""

from __future__ import annotations

import pytest

from panelmart.config import DEFAULT_CONFIG
from panelmart.operators import growth as gr
from panelmart.plans import inputs, jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_growth_windows_share_one_window_node(spark, sf01):
    staged = inputs.staged_of(spark, sf01)
    mart = gr.growth_mart(staged, DEFAULT_CONFIG)
    text = formatted(mart)
    assert text.count("Window (") == 1
    # one shuffle for the region copies, one for the per-zip series
    assert text.count("Exchange (") <= 2


def test_spread_filter_reaches_the_scan(spark, sf01):
    text = formatted(inputs.spread_of(spark, sf01))
    assert "PushedFilters: [In(region_name" in text


def test_staging_floor_and_prefix_are_plain_expressions(spark, sf01):
    text = plan_text(inputs.staged_of(spark, sf01))
    assert "StartsWith" in text


@pytest.mark.parametrize(
    "name",
    ["zip_growth_mart", "metro_benchmark_mart_exact", "metro_growth_rank", "spread_mart", "county_off_peak"],
)
def test_no_python_udf(spark, sf01, scratch, name):
    job = getattr(jobs, name)
    kwargs = {"out_dir": f"{scratch}/plans/{name}"} if "out_dir" in job.__code__.co_varnames else {}
    text = plan_text(job(spark, sf01, **kwargs))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_spot_read_scans_only_requested_months(spark, sf01):
    text = formatted(jobs.spot_month_read(spark, sf01))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "m_2010_06_30" in schema_line and "m_2000_01_31" not in schema_line
