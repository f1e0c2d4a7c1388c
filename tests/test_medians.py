"""Exact order statistics against a brute-force answer, and the sketch against exact medians."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from panelmart.operators.benchmark import cohort_medians
from panelmart.operators.medians import exact_interpolated_median, exact_lower_median
from panelmart.plans import inputs


def _groups(seed: int):
    rng = random.Random(seed)
    rows = []
    for g in range(16):
        n = rng.choice([1, 2, 3, 4, 7, 100, 1001, 3000])
        kind = g % 4
        for _ in range(n):
            if kind == 0:
                v = rng.choice([1.0, 2.0, 2.0, 3.0])  # heavy ties
            elif kind == 1:
                v = rng.uniform(-1e6, 1e6)  # both signs
            elif kind == 2:
                v = rng.lognormvariate(12, 1)  # home-value-like
            else:
                v = rng.choice([0.0, -0.0, 5e-310, 1e300, -1e300, 7.0])  # extremes
            rows.append((g, v))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_order_statistics_match_brute_force(spark, seed):
    rows = _groups(seed)
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    lower = {r.g: (r.n, r.median) for r in exact_lower_median(df, ["g"], "v").collect()}
    middle = {r.g: r.median for r in exact_interpolated_median(df, ["g"], "v").collect()}
    values: dict[int, list[float]] = {}
    for g, v in rows:
        values.setdefault(g, []).append(v)
    for g, vs in values.items():
        s = sorted(vs)
        assert lower[g] == (len(s), s[(len(s) + 1) // 2 - 1])
        assert middle[g] == pytest.approx(statistics.median(s), rel=1e-12, abs=1e-300)


def test_exact_median_ignores_partitioning(spark):
    rows = _groups(3)
    a = exact_lower_median(spark.createDataFrame(rows, "g int, v double").repartition(1), ["g"], "v")
    b = exact_lower_median(spark.createDataFrame(rows, "g int, v double").repartition(13), ["g"], "v")
    assert sorted(a.collect()) == sorted(b.collect())


def test_one_hot_group_is_exact(spark):
    """A single group holding every row still gives the exact lower median."""
    df = spark.range(0, 200001).select(F.lit(1).alias("g"), ((F.col("id") * 7919) % 200001).cast("double").alias("v"))
    got = exact_lower_median(df, ["g"], "v").first()
    assert (got.n, got.median) == (200001, 100000.0)


def test_sketch_within_one_percent_of_exact(spark, sf01):
    staged = inputs.staged_of(spark, sf01)
    approx = {r.month: r for r in cohort_medians(staged, "approx").collect()}
    exact = {r.month: r for r in cohort_medians(staged, "exact").collect()}
    assert approx.keys() == exact.keys()
    for month, e in exact.items():
        for col in ("focus_median", "state_median", "national_median"):
            a, x = approx[month][col], e[col]
            assert (a is None) == (x is None)
            if x is not None:
                assert abs(a - x) <= 0.01 * x


def test_refinement_path_is_exact(spark):
    """Ties, a group of equal values, a NULL key and a group crowded into one narrow cell."""
    from panelmart.operators.medians import lower_rank, order_statistics, upper_rank

    rng = random.Random(5)
    rows = [(0, float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [(1, rng.lognormvariate(12, 1)) for _ in range(2001)]
    rows += [(2, 7.0)] * 500  # one hot group of equal values settles without ranking
    rows += [(3, -1.5)]
    rows += [(None, float(v)) for v in (5, 1, 9, 7)]
    rows += [(4, 1e6 + rng.randint(0, 3) / 1e6) for _ in range(4000)] + [(4, 1.0), (4, 2e6)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {
        r.g: (r.n, r.lo, r.hi)
        for r in order_statistics(df, ["g"], "v", {"lo": lower_rank, "hi": upper_rank}).collect()
    }
    values: dict[int, list[float]] = {}
    for g, v in rows:
        values.setdefault(g, []).append(v)
    assert got.keys() == values.keys()
    for g, vs in values.items():
        s = sorted(vs)
        assert got[g] == (len(s), s[(len(s) + 1) // 2 - 1], s[len(s) // 2])


@pytest.mark.parametrize("window_rows", [100, 1000])
def test_large_and_small_groups_are_exact_together(spark, window_rows):
    """Groups on both sides of the size up to which a window sorts them, one without a key."""
    from panelmart.operators.medians import lower_rank, order_statistics, upper_rank

    rows = [(g if g else None, v) for g, v in _groups(4)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(3)
    got = order_statistics(df, ["g"], "v", {"lo": lower_rank, "hi": upper_rank}, window_rows=window_rows).collect()
    values: dict[int | None, list[float]] = {}
    for g, v in rows:
        values.setdefault(g, []).append(v)
    expected = {(g, len(vs), sorted(vs)[(len(vs) + 1) // 2 - 1], sorted(vs)[len(vs) // 2]) for g, vs in values.items()}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_many_small_groups_are_moved_once(spark):
    """Every row goes through one shuffle by group, not one per counting pass."""
    df = spark.range(60000).select((F.col("id") % 20000).alias("g"), F.col("id").cast("double").alias("v"))
    plan = exact_lower_median(df, ["g"], "v")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
