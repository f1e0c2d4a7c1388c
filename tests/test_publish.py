"""Published names, and what a new release changes."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixtures import CFG, d, zip_wide
from panelmart.operators.pressure import pair_metros, short_metro_name, unpaired_names
from panelmart.operators.revisions import compare_cells, revision_summary
from panelmart.plans import jobs
from panelmart.plans.publish import create_staged_view
from panelmart.sources.tables import publish_table


def test_published_names_can_be_queried_and_replaced(spark, sf001, scratch):
    for _ in range(2):
        listed = {r.object_name: r for r in jobs.published_marts(spark, sf001, out_dir=f"{scratch}/published").collect()}
    assert len(listed) == 8 and listed["staged_zips"].object_type == "view"
    assert listed["zip_growth"].row_count == listed["staged_zips"].row_count == jobs.staged_panel(spark, sf001).count()
    few = spark.table("zip_long").where("month = '2020-01-31'").limit(3).collect()
    publish_table(spark.createDataFrame(few, spark.table("zip_long").schema), "zip_long", f"{scratch}/published/published/zip_long")
    assert spark.sql("SELECT count(*) AS n FROM staged_zips").first().n == sum(r.value > 10000 for r in few)


def test_marts_of_another_database_are_left_alone(spark, sf001, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS home_values")
    own = publish_table(spark.createDataFrame([(1,)], "kept int"), "spread", f"{scratch}/own_spread")
    listed = jobs.published_marts(spark, sf001, out_dir=f"{scratch}/elsewhere", database="home_values")
    assert listed.count() == 8 and spark.table("home_values.staged_zips").count() > 0
    assert spark.table("spread").columns == own.columns


def test_staged_view_quotes_its_parameters(spark, scratch):
    rows = [("1", "O'X", "L'A, B", "C", d("2020-01-31"), 20000.0)]
    publish_table(spark.createDataFrame(rows, "zip_code string, state string, metro string, county string, month date, value double"), "zip_long", f"{scratch}/quoted")
    row = create_staged_view(spark, CFG.with_(focus_state="O'X", focus_prefix="L'A")).first()
    assert row.is_focus_state and row.is_focus_metro


def test_changes_between_releases(spark):
    new = zip_wide(spark)
    old = new.where("region_id <> 2").drop("m_2020_04_30").withColumns(
        {"m_2020_01_31": F.when(F.col("region_id") == 4, 5.0).otherwise(F.col("m_2020_01_31") * 2)}
    )
    got = {r.month: r[1:] for r in revision_summary(compare_cells(new, old)).collect()}
    assert got[d("2020-01-31")] == (0, 2, 1, 1, 0.5)
    assert got[d("2020-02-29")] == (3, 0, 0, 0, None)
    assert got[d("2020-03-31")] == (3, 0, 1, 0, None)


def test_metro_names_pair_by_short_form(spark):
    names = ["A-B, ST-SU", "A, ST", "C, D-E, XX", "F-G", "H-I, ZZ", "K-L, YY"]
    metros = spark.createDataFrame([(n,) for n in names], "metro string")
    short = {r.metro: r.s for r in metros.withColumn("s", short_metro_name(F.col("metro"))).collect()}
    assert short == dict(zip(names, ["A, ST-SU", "A, ST", "C, D, XX", "F", "H, ZZ", "K, YY"]))
    series = spark.createDataFrame([("A, ST-SU",), ("H-I, ZZ",), ("H, ZZ",), ("F",)], "metro_name string")
    pairs = pair_metros(metros, series)
    assert {r.metro: r.metro_name for r in pairs.where("metro_name is not null").collect()} == {
        "A-B, ST-SU": "A, ST-SU", "H-I, ZZ": "H-I, ZZ", "F-G": "F",
    }
    assert {tuple(r) for r in unpaired_names(pairs, series).collect()} == {
        ("zip values", "A, ST"), ("zip values", "C, D-E, XX"), ("zip values", "K-L, YY"), ("metro series", "H, ZZ"),
    }
