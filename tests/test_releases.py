"""Values of past releases, and a growth mart that follows revisions. All values are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from fixtures import CFG, d, zip_wide
from panelmart.operators import medians
from panelmart.operators.growth import growth_mart
from panelmart.operators.reshape import unpivot_periods, zip_panel
from panelmart.operators.staging import stage
from panelmart.plans import history
from panelmart.plans.growth_refresh import changed_growth, refresh_growth, stored_growth


def _releases(spark):
    """A month more each time; a value revised and back, a region withdrawn and back."""
    wide = zip_wide(spark)
    second = wide.withColumn("m_2020_01_31", F.when(F.col("region_id") == 1, 5e5).otherwise(F.col("m_2020_01_31")))
    return [wide.drop("m_2020_04_30", "m_2020_05_31"), second.drop("m_2020_05_31"), wide.where("region_id <> 2"), wide]


def _cells(df):
    return sorted(map(tuple, df.collect()))


def test_any_release_can_be_read_back(spark, tmp_path):
    root = str(tmp_path / "history")
    releases = _releases(spark)
    for number, wide in enumerate(releases, 1):
        history.add_release(wide, root, number)
        history.add_release(wide, root, number)  # as after a stop
    for number, wide in enumerate(releases, 1):
        expected = _cells(unpivot_periods(wide, ["region_id"], dedupe=True))
        assert _cells(history.values_as_of(spark, root, number).select("region_id", "month", "value")) == expected
        held = history.value_runs(spark, root).where(F.lit(number).between(F.col("first_release"), F.col("last_release")))
        assert _cells(held.select("region_id", "month", "value")) == expected
    runs = {(r.value, r.first_release, r.last_release) for r in history.value_runs(spark, root).where("month = '2020-01-31' and region_id < 3").collect()}
    assert runs == {(1e5, 1, 1), (5e5, 2, 2), (1e5, 3, 4), (2e5, 1, 2), (2e5, 4, 4)}
    with pytest.raises(ValueError):
        history.add_release(releases[0], root, 2)
    with pytest.raises(ValueError):
        history.values_as_of(spark, root, 9)


def test_a_region_is_moved_and_stored_as_one_row(spark, tmp_path):
    """Also with copies, rows that differ under one id, and NaN."""
    root = str(tmp_path / "history")
    wide = zip_wide(spark)
    other = wide.where("region_id = 1").withColumn("m_2020_01_31", F.lit(7e5)).withColumn("m_2020_02_29", F.lit(float("nan")))
    history.add_release(wide.union(wide).union(other), root, 1)
    stored = spark.read.parquet(os.path.join(root, "release=1"))
    assert stored.count() == stored.select("region_id").distinct().count() == wide.select("region_id").distinct().count()
    got = {(r.region_id, r.month): r.value for r in history.values_as_of(spark, root, 1).collect()}
    expected = {(r.region_id, r.month): r.value for r in unpivot_periods(wide, ["region_id"], dedupe=True).collect()}
    assert got == expected | {(1, d("2020-01-31")): 7e5}


def test_a_new_release_leaves_older_headlines_alone(spark, tmp_path):
    root = str(tmp_path / "history")
    shown = []
    for number, wide in enumerate(_releases(spark), 1):
        history.add_release(wide, root, number)
        rows = history.headline_vintages(history.value_runs(spark, root), zip_wide(spark), CFG).collect()
        shown.append({(r.release, r.month, r.cohort): r.median_value for r in rows})
        assert all(r.revision == 0 for r in rows if r.release == number)
    for before, after in zip(shown, shown[1:]):
        assert before.items() <= after.items()
    assert shown[-1][2, d("2020-01-31"), "focus_median"] == 2e5


def test_headlines_store_a_value_once_for_all_releases_that_held_it(spark, tmp_path, monkeypatch):
    wide, root, written = zip_wide(spark), str(tmp_path / "history"), []
    for number in (1, 2, 3):
        history.add_release(wide, root, number)
    stash = medians.stash
    for module in (history, medians):
        monkeypatch.setattr(module, "stash", lambda df: written.append(stash(df)) or written[-1])
    runs = history.value_runs(spark, root)
    assert {r.release for r in history.headline_vintages(runs, wide, CFG).collect()} == {1, 2, 3}
    assert sum(df.count() for df in written) == runs.count()


def test_growth_mart_follows_revisions_moves_and_withdrawals(spark, tmp_path):
    root = str(tmp_path / "mart")
    wide = zip_wide(spark)
    moved = wide.withColumn("state", F.when(F.col("region_id") == 3, "CC").otherwise(F.col("state")))
    revised = moved.withColumn("m_2020_02_29", F.when(F.col("region_id") == 1, 9e5).otherwise(F.col("m_2020_02_29")))
    steps = [(wide, {"30001", "30002", "31003", "00501"}), (wide, set()), (moved, {"31003"}), (revised, {"30001"}),
             (revised.where("state = 'AA'"), set()), (revised.where("region_id < 0"), set()), (wide, {"30001", "30002", "31003", "00501"})]
    for release, redone in steps:
        # What a stopped run left behind is written over.
        rows = os.path.join(root, "rows")
        number = len(os.listdir(rows)) + 1 if os.path.isdir(rows) else 1
        zip_wide(spark).limit(1).write.parquet(os.path.join(rows, f"batch={number}", "area=state AA"))
        got = refresh_growth(release, root, CFG)
        assert {r.zip_code for r in got.where("is_refreshed").collect()} == redone
        expected = growth_mart(stage(zip_panel(release), CFG), CFG).collect()
        assert not diff_rows([tuple(r) for r in stored_growth(spark, root).collect()], [tuple(r) for r in expected])
        assert got.count() == len(expected)


def test_a_changed_zip_is_moved_as_one_row_and_a_state_lies_in_few_tasks(spark):
    """Also a zip with regions in two states, whose windows need all its rows."""
    wide = zip_wide(spark)
    wide = wide.union(wide).union(wide.where("region_id = 1").withColumns({"region_id": F.lit(99), "state": F.lit("ZZ")}))
    changed = zip_panel(wide).select("zip_code", "state").distinct()
    got = changed_growth(wide, changed, CFG, task_rows=4)
    after_unpivot = got._jdf.queryExecution().executedPlan().toString().partition("Generate")[0]
    assert "Window" in after_unpivot and "Exchange" not in after_unpivot
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in growth_mart(stage(zip_panel(wide), CFG), CFG).collect()])
    held = got.select("state", F.spark_partition_id().alias("task")).distinct().collect()
    assert len({r.task for r in held}) > 1 and len(held) < len({r.task for r in held}) + len({r.state for r in held})


def test_a_revision_reaches_the_zips_rows_in_another_state(spark, tmp_path):
    root, wide = str(tmp_path / "mart"), zip_wide(spark)
    later = {name: F.lit(None).cast("double") for name in wide.columns if name.startswith("m_")} | {"m_2020_05_31": F.lit(3e5)}
    wide = wide.union(wide.where("region_id = 1").limit(1).withColumns({"region_id": F.lit(99), "state": F.lit("ZZ"), **later}))
    refresh_growth(wide, root, CFG)
    revised = wide.withColumn("m_2020_01_31", F.when(F.col("region_id") == 1, 5e5).otherwise(F.col("m_2020_01_31")))
    got = refresh_growth(revised, root, CFG)
    assert {(r.zip_code, r.state) for r in got.where("is_refreshed").collect()} == {("30001", "AA"), ("30001", "ZZ")}
    expected = growth_mart(stage(zip_panel(revised), CFG), CFG).collect()
    assert not diff_rows([tuple(r) for r in stored_growth(spark, root).collect()], [tuple(r) for r in expected])
