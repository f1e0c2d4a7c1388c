"""Approximate jobs against exact medians: same rows, every median within 1% relative."""

from __future__ import annotations

import pytest
from panelmart.plans import jobs

# job -> (key columns, columns bounded to 1%, columns that must match exactly)
SHAPES = {
    "metro_monthly_medians": (["metro", "month"], ["metro_median"], ["zip_rows"]),
    "county_growth": (["state", "county", "month"], ["county_median"], []),
    "benchmark_long": (["month", "geography"], ["value"], []),
}


def test_accuracy_audit_passes_everywhere(spark, sf01):
    audit = jobs.median_accuracy_audit(spark, sf01)
    statuses = {r.status for r in audit.collect()}
    assert statuses == {"PASS"}


def test_growth_rank_keeps_the_exact_rows(spark, sf01):
    approx = {(r.metro, r.month) for r in jobs.metro_growth_rank(spark, sf01).collect()}
    exact = {(r.metro, r.month) for r in jobs.metro_growth_rank_exact(spark, sf01).collect()}
    assert approx == exact


def test_off_peak_is_never_positive(spark, sf01):
    peaks = jobs.county_off_peak(spark, sf01).collect()
    assert peaks
    assert all(r.off_peak <= 0 and r.peak_month <= r.latest_month for r in peaks)
    assert [r.off_peak for r in peaks] == sorted(r.off_peak for r in peaks)


def test_tiers_partition_the_multiples(spark, sf01):
    multiples = jobs.zip_growth_multiple(spark, sf01).collect()
    tiers = jobs.multiple_by_tier(spark, sf01).collect()
    assert sum(t.zips for t in tiers) == len(multiples)
    assert all(t.quadrupled <= t.tripled <= t.zips for t in tiers)
