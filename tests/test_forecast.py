"""Forecasts on small made-up series and on the whole panel."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from fixtures import d
from panelmart.operators.forecast import HORIZON, value_forecast
from panelmart.plans import jobs

SCHEMA = "zip_code string, month date, value double"


def month_end(n: int) -> dt.date:
    """The last day of the ``n``-th month after December 2015."""
    return dt.date(2016 + n // 12, n % 12 + 1, 1) - dt.timedelta(days=1)


def test_steady_growth_is_carried_on_and_short_series_stay(spark):
    last = 72
    rows = [(z, month_end(n), 100000.0 * 1.01**n) for z in ("00001", "00002") for n in range(1, last + 1)]
    rows = [r for r in rows if r[0] == "00001" or r[1] <= month_end(last - 2)]  # The second reports late.
    rows += [("00003", month_end(last), 50000.0), ("00004", month_end(last - 20), 70000.0)]
    got = {(r.zip_code, r.origin, r.horizon): r for r in value_forecast(spark.createDataFrame(rows, SCHEMA), month_end(last)).collect()}
    now, before = month_end(last), month_end(last - 12)
    assert len(got) == (4 + 3) * HORIZON  # The third has no row up to the earlier origin.
    for h in range(1, HORIZON + 1):
        for zip_code in ("00001", "00002"):
            row = got[zip_code, now, h]
            assert row.month == month_end(last + h) and row.actual is None
            assert row.forecast == pytest.approx(100000.0 * 1.01 ** (last + h))
        test = got["00001", before, h]
        assert test.forecast == pytest.approx(test.actual) and test.last_value == pytest.approx(100000.0 * 1.01 ** (last - 12))
        assert (got["00002", before, h].actual is None) == (h > 10)
        assert got["00003", now, h].forecast == 50000.0 and got["00004", before, h].forecast == 70000.0


def test_no_rows_give_no_forecasts(spark):
    assert value_forecast(spark.createDataFrame([], SCHEMA), None).count() == 0


def test_test_year_beats_no_change_and_does_not_see_it(spark, sf01, scratch):
    got = jobs.value_forecast(spark, sf01, out_dir=f"{scratch}/forecast").collect()
    tested = [r for r in got if r.actual is not None]
    miss = lambda name: statistics.median(abs(r[name] / r.actual - 1) for r in tested)
    assert miss("forecast") < miss("last_value")

    staged = jobs.staged_panel(spark, sf01)
    seen = {(r.zip_code, r.month): r.value for r in staged.select("zip_code", "month", "value").collect()}
    latest = max(month for _, month in seen)
    assert latest == d("2026-07-31") and all(r.actual == seen.get((r.zip_code, r.month)) for r in got)
    assert len(got) == HORIZON * sum(
        len({z for z, month in seen if month <= origin}) for origin in (latest, d("2025-07-31"))
    )
    changed = staged.withColumn("value", F.when(F.col("month") > "2025-07-31", F.col("value") * 3 + 1).otherwise(F.col("value")))
    again = value_forecast(changed, latest).where("origin = '2025-07-31'").collect()
    key = lambda r: (r.zip_code, r.month)
    assert {key(r): r.forecast for r in again} == {key(r): r.forecast for r in got if r.origin == d("2025-07-31")}
