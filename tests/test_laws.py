"""Round trips and counting laws between the reshaping jobs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from panelmart.functions.periods import month_columns
from panelmart.plans import jobs
from panelmart.sources.wide import read_table


def test_unpivot_then_pivot_restores_every_non_empty_cell(spark, odd_dir):
    long = jobs.period_unpivot(spark, odd_dir).where(F.col("table_name") == "zip_home_values")
    wide = read_table(spark, odd_dir, "zip_home_values")
    months = month_columns(wide.columns)
    labels = [day.isoformat() for _, day in months]
    back = (
        long.withColumn("label", F.date_format("month", "yyyy-MM-dd"))
        .groupBy("region_id")
        .pivot("label", labels)
        .agg(F.first("value"))
    )
    restored = {r["region_id"]: r for r in back.collect()}
    original = {}
    for row in wide.select("region_id", *[n for n, _ in months]).collect():
        original.setdefault(row["region_id"], row)
    for rid, row in original.items():
        for (name, day), label in zip(months, labels):
            v = row[name]
            empty = v is None or (isinstance(v, float) and math.isnan(v))
            got = restored[rid][label] if rid in restored else None
            assert got == (None if empty else v), (rid, name)


def test_observations_equal_panel_rows(spark, odd_dir):
    profile = {r.table_name: r for r in jobs.null_profile(spark, odd_dir).collect()}
    assert profile["zip_home_values"].observations == jobs.panel_of(spark, odd_dir).count()
    metro = jobs.metro_long_of(spark, odd_dir).groupBy("measure").count().collect()
    by_measure = {r.measure: r["count"] for r in metro}
    assert profile["metro_sale_prices"].observations == by_measure["median_sale_price"]
    assert profile["metro_list_prices"].observations == by_measure["median_list_price"]
    assert profile["metro_price_cuts"].observations == by_measure["price_cut_share"]
    for r in profile.values():
        assert r.cells == r.regions * r.month_columns
        assert 0.0 <= r.null_share <= 1.0


def test_spread_is_alignment_restricted_to_two_metros(spark, sf01):
    aligned = jobs.metro_series_alignment(spark, sf01).where(F.col("metro").isin("Harlow Bay, RX", "Nationwide"))
    spread = jobs.spread_of(spark, sf01)
    assert sorted(map(tuple, aligned.collect())) == sorted(map(tuple, spread.collect()))
