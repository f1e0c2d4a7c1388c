"""Operators on small hand-checked tables, one rule at a time."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fixtures import CFG, WIDE_CSV, d, metro_tables, zip_wide
from panelmart.functions.periods import HeaderError, classify_header, month_columns
from panelmart.operators import benchmark as bm
from panelmart.operators import growth as gr
from panelmart.operators import insights as ins
from panelmart.operators import peers
from panelmart.operators import quality as qa
from panelmart.operators import reshape as rs
from panelmart.operators import spread as sp
from panelmart.operators.staging import floor_audit, stage
from panelmart.sources.wide import read_wide_csv


@pytest.fixture(scope="module")
def panel(spark):
    return rs.zip_panel(zip_wide(spark))


@pytest.fixture(scope="module")
def staged(panel):
    return stage(panel, CFG)


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_wide_csv_loads_with_declared_types(spark, scratch):
    path = os.path.join(scratch, "wide.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(WIDE_CSV)
    wide = read_wide_csv(spark, path)
    types = dict(wide.dtypes)
    assert types["region_name"] == "string"
    assert types["m_2020_05_31"] == "double"  # an all-empty month still loads as a number
    panel = rs.zip_panel(wide)
    assert panel.count() == 14
    zips = {r.zip_code for r in panel.select("zip_code").distinct().collect()}
    assert zips == {"30001", "30002", "31003", "00501"}
    metros = {r.metro for r in panel.select("metro").distinct().collect()}
    assert "Alpha-Beta, AA" in metros


def test_unpivot_drops_empty_cells_and_copies(panel):
    # 20 cells, 6 empty (one of them NaN), the copied row counted once
    assert panel.count() == 14


def test_placed_regions_give_the_growth_mart_without_another_shuffle(spark):
    wide = zip_wide(spark)
    months = month_columns(wide.columns)
    # Copies, and a postal code that two regions share, each with months of its own.
    early, late = months[0][0], months[-1][0]
    other = wide.limit(1).select(
        *[F.lit(99).cast(t).alias(c) if c == "region_id" else F.lit("77777").cast(t).alias(c) if c == "region_name"
          else F.lit(50000.0).alias(c) if c == early else F.lit(None).cast(t).alias(c) if c in dict(months) else F.col(c) for c, t in wide.dtypes]
    )
    second = other.withColumns({"region_id": F.lit(98).cast(dict(wide.dtypes)["region_id"]), early: F.lit(None).cast("double"), late: F.lit(60000.0)})
    wide = wide.union(wide).union(other).union(second)
    panel = rs.unpack_periods(rs.zip_regions(wide), ["zip_code", "state", "metro", "county"], months)
    expected = rs.zip_panel(wide)
    assert sorted(map(str, panel.collect())) == sorted(map(str, expected.collect()))
    growth = gr.growth_mart(stage(panel, CFG), CFG)
    assert sorted(map(str, growth.collect())) == sorted(map(str, gr.growth_mart(stage(expected, CFG), CFG).collect()))
    assert growth._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1


def test_growth_of_regions_that_share_a_zip_does_not_depend_on_row_order(spark):
    rows = [("1", s, None, "c", d(f"2020-0{m}-28"), 20000.0 * m + n, None, None) for m in (1, 2, 3) for n, s in enumerate("ABC")]
    staged = "zip_code string, state string, metro string, county string, month date, value double, is_focus_state boolean, is_focus_metro boolean"
    one, other = (gr.growth_mart(spark.createDataFrame(r, staged).coalesce(1), CFG).collect() for r in (rows, rows[::-1]))
    assert sorted(map(str, one)) == sorted(map(str, other))


def test_zip_padding_keeps_long_codes(spark):
    from panelmart.functions.columns import pad_zip

    got = spark.createDataFrame([("501",), ("12345",), ("1234567",)], "z string").select(pad_zip("z").alias("p"))
    assert [r.p for r in got.collect()] == ["00501", "12345", "1234567"]


def test_header_guard():
    assert month_columns(["region_id", "m_2020_01_31"]) == [("m_2020_01_31", d("2020-01-31"))]
    with pytest.raises(HeaderError):
        month_columns(["region_id", "region_name"])
    with pytest.raises(HeaderError):
        month_columns(["region_id", "m_2020_02_30"])  # not a real day
    with pytest.raises(HeaderError):
        month_columns(["region_id", "m_2020_01_31", "Notes"])
    roles = [r[2] for r in classify_header(["region_id", "m_2020_01_31", "M_2020_01_31", "m_2020_13_31"])]
    assert roles == ["id", "month", "invalid", "invalid"]


def test_metro_tables_take_no_columns_of_smaller_areas(spark):
    sale = metro_tables(spark)["median_sale_price"]
    assert rs.metro_panel(sale, "median_sale_price").count() == 3
    with pytest.raises(HeaderError):
        rs.metro_panel(sale.withColumn("city", F.lit("One")), "median_sale_price")


def test_zip_counts_without_unpivoting(spark, staged):
    wide = zip_wide(spark)
    low = wide.withColumns({c: F.lit(5.0) for c in wide.columns if c.startswith("m_")}).withColumn("region_name", F.lit("77777"))
    nan = low.withColumns({c: F.lit(float("nan")) for c in wide.columns if c.startswith("m_")}).withColumn("metro", F.lit("Empty, BB"))
    counts = {r.metro: r.zip_count for r in peers.metro_zip_counts(wide.union(low).union(nan), CFG.floor).collect()}
    assert counts == {"Alpha-Beta, AA": 2, "Alpine, BB": 1} == {r.metro: r.zip_count for r in peers.group_sizes(staged).collect()}


def test_floor_and_flags(panel, staged):
    audit = floor_audit(panel, 10000).first()
    assert (audit.total_rows, audit.dropped_rows) == (14, 1)
    assert audit.drop_share == pytest.approx(1 / 14)
    assert staged.count() == 13
    assert staged.where("is_focus_state").count() == 10
    flags = {r.zip_code: r.is_focus_metro for r in staged.select("zip_code", "is_focus_metro").distinct().collect()}
    assert flags == {"30001": True, "30002": True, "31003": None, "00501": False}


def test_growth_windows_count_rows(staged):
    mart = by(gr.growth_mart(staged, CFG), "zip_code", "month")
    assert mart[("30001", d("2020-03-31"))].yoy_growth == pytest.approx(0.21)
    assert mart[("30001", d("2020-04-30"))].yoy_growth == pytest.approx(-0.01)
    assert mart[("30002", d("2020-03-31"))].yoy_growth is None
    assert mart[("30002", d("2020-04-30"))].yoy_growth == pytest.approx(0.65)
    # the floored January leaves February as the first value
    assert mart[("31003", d("2020-04-30"))].index_vs_start == pytest.approx(1.6)
    assert mart[("30001", d("2020-02-29"))].rolling_mean == pytest.approx(105000.0)
    assert mart[("30001", d("2020-01-31"))].prior_value is None


def test_growth_calendar_never_reaches_past_a_gap(staged):
    cal = by(gr.yoy_growth_calendar(staged, 2), "zip_code", "month")
    assert cal[("30002", d("2020-03-31"))].yoy_growth == pytest.approx(0.65)
    assert cal[("30002", d("2020-04-30"))].yoy_growth is None


@pytest.mark.parametrize("method", ["exact", "approx"])
def test_cohort_medians(staged, method):
    med = by(bm.cohort_medians(staged, method), "month")
    expected = {
        "2020-01-31": (100000, 100000, 100000),
        "2020-02-29": (110000, 50000, 110000),
        "2020-03-31": (121000, 121000, 121000),
        "2020-04-30": (108900, 108900, 108900),
    }
    for month, (focus, state, nation) in expected.items():
        row = med[(d(month),)]
        assert (row.focus_median, row.state_median, row.national_median) == (focus, state, nation)


def test_exact_spot_medians_interpolate(spark):
    got = by(qa.exact_spot_medians(zip_wide(spark), CFG.spot_months, 10000), "month")
    assert got[(d("2020-01-31"),)].exact_median == 150000
    assert got[(d("2020-02-29"),)].exact_median == 110000
    assert got[(d("2020-03-31"),)].exact_median == 210500
    assert got[(d("2020-04-30"),)].exact_median == 219450
    assert got[(d("2020-01-31"),)].n_values == 2


def test_exact_spot_medians_empty_month(spark):
    got = qa.exact_spot_medians(zip_wide(spark), ["2020-05-31"], 10000).first()
    assert (got.n_values, got.exact_median) == (0, None)


def test_reconciliation_fails_closed(spark, staged):
    exact = qa.exact_spot_medians(zip_wide(spark), CFG.spot_months, 10000)
    recon = by(qa.reconcile_medians(exact, bm.benchmark_mart(staged, CFG, "exact"), 0.01), "month")
    assert recon[(d("2020-02-29"),)].status == "PASS"
    assert recon[(d("2020-01-31"),)].status == "FAIL"
    missing = qa.reconcile_medians(
        qa.exact_spot_medians(zip_wide(spark), ["2020-05-31"], 10000), bm.benchmark_mart(staged, CFG, "exact")
    ).first()
    assert missing.status == "FAIL"


def test_growth_rank_ranks_before_picking_focus(staged):
    top = peers.top_groups(peers.group_sizes(staged), CFG.top_n)
    ranked = by(peers.metro_growth_rank(peers.metro_monthly_medians(staged, top, "exact"), 2), "metro", "month")
    assert ranked[("Alpha-Beta, AA", d("2020-03-31"))].yoy_rank == 1
    assert ranked[("Alpine, BB", d("2020-04-30"))].yoy_rank == 1
    assert ranked[("Alpine, BB", d("2020-04-30"))].metro_yoy == pytest.approx(1 / 3)
    assert ranked[("Alpha-Beta, AA", d("2020-04-30"))].yoy_rank == 2
    mart = by(bm.benchmark_mart(staged, CFG, "exact"), "month")
    assert mart[(d("2020-04-30"),)].focus_rank == 2
    assert mart[(d("2020-01-31"),)].focus_rank is None


def test_rank_ties_share_and_leave_gaps(spark):
    df = spark.createDataFrame(
        [("a", d("2020-01-31"), 0.1), ("b", d("2020-01-31"), 0.1), ("c", d("2020-01-31"), 0.05)],
        "metro string, month date, g double",
    )
    ranks = {r.metro: r.rank for r in peers.rank_within_period(df, "g").collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3}


def test_top_groups_breaks_ties_by_name(spark):
    sizes = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "metro string, zip_count long")
    top = [(r.metro, r.size_rank) for r in peers.top_groups(sizes, 2).orderBy("size_rank").collect()]
    assert top == [("c", 1), ("a", 2)]


def test_focus_metro_outside_top_n_has_no_rank(staged):
    mart = bm.benchmark_mart(staged, CFG.with_(top_n=1, focus_prefix="Alpine"), "exact")
    assert mart.where(F.col("focus_rank").isNotNull()).count() == 0
    assert mart.count() == 4


def test_swings_are_strict_and_row_based(staged):
    extract = gr.growth_mart(staged, CFG).where("is_focus_state")
    swings = by(qa.find_swings(extract, 0.60), "zip_code", "month")
    assert set(swings) == {("30002", d("2020-03-31")), ("31003", d("2020-03-31"))}
    assert swings[("31003", d("2020-03-31"))].mom_change == 0.6000000000000001


def test_county_labels(spark):
    lookup = spark.createDataFrame([("Saint Kestrel County", "St. Kestrel")], "county string, county_label string")
    rows = spark.createDataFrame(
        [("1", "Saint Kestrel County"), ("2", "Elm County County"), ("3", None), ("4", "Marsh Parish")],
        "zip_code string, county string",
    )
    got = by(ins.enrich_counties(rows, lookup), "zip_code")
    assert (got[("1",)].county_label, got[("1",)].is_core_county) == ("St. Kestrel", True)
    assert got[("2",)].county_label == "Elm"
    assert (got[("3",)].county_label, got[("3",)].is_core_county) == (None, False)
    assert (got[("4",)].county_label, got[("4",)].is_core_county) == ("Marsh Parish", False)


def test_off_peak_earliest_tied_peak(staged):
    peaks = by(ins.off_peak(ins.county_growth(staged, 2, "exact")), "state", "county")
    north = peaks[("AA", "North County")]
    assert (north.peak_median, north.peak_month) == (121000, d("2020-03-31"))
    assert north.off_peak == pytest.approx(-0.10)
    south = peaks[("AA", "South County")]
    assert (south.peak_month, south.off_peak) == (d("2020-03-31"), 0.0)


def test_spread_aligns_staggered_series(spark):
    t = metro_tables(spark)
    long = rs.metro_panels(t["median_sale_price"], t["median_list_price"], t["price_cut_share"])
    spread = by(sp.spread_mart(long, ["Alpha, AA", "Nation"]), "metro", "month")
    assert len(spread) == 4
    jan = spread[("Alpha, AA", d("2020-01-31"))]
    assert (jan.median_sale_price, jan.median_list_price, jan.sale_to_list_ratio) == (None, 200000, None)
    assert spread[("Alpha, AA", d("2020-02-29"))].sale_to_list_ratio == pytest.approx(1.05)
    assert spread[("Alpha, AA", d("2020-03-31"))].sale_to_list_ratio is None
    assert spread[("Nation", d("2020-02-29"))].price_cut_share == pytest.approx(0.21)
    gap = by(sp.price_cut_gap(long, "Alpha, AA", "Nation"), "month")
    assert gap[(d("2020-02-29"),)].cut_gap_pp == pytest.approx(4.0)
    assert gap[(d("2020-01-31"),)].cut_gap_pp is None


def test_growth_multiple_and_tiers(staged):
    mult = ins.growth_multiple(staged, "2020-01-31")
    rows = by(mult, "zip_code")
    assert set(rows) == {("30001",), ("30002",)}
    assert rows[("30002",)].multiple == pytest.approx(1.65)
    tiers = by(ins.multiple_by_tier(mult, (150000, 300000), (1.5, 3.0)), "tier")
    assert tiers[("under_150k",)].zips == 1
    assert tiers[("middle",)].tripled == 1


def test_latest_period_and_area(staged):
    mart = gr.growth_mart(staged, CFG)
    latest = ins.latest_period(mart)
    assert {r.month for r in latest.collect()} == {d("2020-04-30")}
    assert latest.count() == 4
    area = ins.select_area(mart, {"state": "AA", "county": "North County"})
    assert {r.zip_code for r in area.collect()} == {"30001"}


def test_coverage_of_empty_input(staged):
    empty = staged.where(F.lit(False))
    got = ins.coverage_summary(empty).first()
    assert (got.counties, got.zips, got.first_month, got.last_month) == (0, 0, None, None)
    assert floor_audit(empty.select("value"), 10000).first().drop_share is None


def test_benchmark_long_and_index(staged):
    long = rs.benchmark_long(bm.benchmark_mart(staged, CFG, "exact"))
    trend = by(ins.indexed_trend(long, ["focus_median", "national_median"]), "geography", "month")
    assert trend[("focus_median", d("2020-01-31"))]["index"] == 100.0
    assert trend[("national_median", d("2020-03-31"))]["index"] == pytest.approx(121.0)


def test_report_fails_on_fail_only(spark):
    from panelmart.operators.quality import REPORT_SCHEMA

    flagged = spark.createDataFrame([("swings", "FLAG", 2.0, None, "")], REPORT_SCHEMA)
    assert qa.assert_passed(flagged) is flagged
    failed = spark.createDataFrame([("rows_growth", "FAIL", 1.0, 2.0, "")], REPORT_SCHEMA)
    with pytest.raises(qa.ValidationFailed):
        qa.assert_passed(failed)


def test_cohort_medians_interpolated(staged):
    med = by(bm.cohort_medians(staged, "interpolated"), "month")
    # January: focus 100000 and 200000 average to 150000; March nation: 121000 and 300000
    assert med[(d("2020-01-31"),)].focus_median == 150000
    assert med[(d("2020-03-31"),)].national_median == 210500
    assert med[(d("2020-02-29"),)].focus_median == 110000


def test_align_frames_matches_full_outer_joins(spark):
    a = spark.createDataFrame([("x", 1, 1.0), ("x", 2, 2.0)], "metro string, month int, value double")
    b = spark.createDataFrame([("x", 2, 20.0), ("y", 3, 30.0)], "metro string, month int, value double")
    c = spark.createDataFrame([("x", 1, 100.0)], "metro string, month int, value double")
    got = sorted(tuple(r) for r in sp.align_frames({"a": a, "b": b, "c": c}).collect())
    joined = (
        a.withColumnRenamed("value", "a")
        .join(b.withColumnRenamed("value", "b"), ["metro", "month"], "full")
        .join(c.withColumnRenamed("value", "c"), ["metro", "month"], "full")
    )
    assert got == sorted(tuple(r) for r in joined.select("metro", "month", "a", "b", "c").collect())


def test_spot_read_rejects_a_missing_month(spark):
    with pytest.raises(HeaderError):
        qa.spot_month_read(zip_wide(spark), ["2019-12-31"])


def test_wide_csv_with_an_unknown_header_is_rejected(spark, scratch):
    # Made-up download whose layout gained a notes column.
    path = os.path.join(scratch, "wide_bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("RegionID,RegionName,State,Metro,CountyName,2020-01-31,Notes\n1,501,AA,,X County,100000,n/a\n")
    wide = read_wide_csv(spark, path)
    with pytest.raises(HeaderError):
        rs.zip_panel(wide)


def test_latest_period_as_of_picks_that_month_only(staged):
    mart = gr.growth_mart(staged, CFG)
    march = ins.latest_period(mart, "2020-03-31").collect()
    assert {r.month for r in march} == {d("2020-03-31")}
    assert {r.zip_code for r in march} == {"30001", "30002", "31003", "00501"}
    assert ins.latest_period(mart, "2019-12-31").count() == 0


def test_month_headers_match_whole_and_in_plain_digits():
    from panelmart.functions.periods import parse_month_header

    assert parse_month_header("m_2020_01_31") is not None
    assert parse_month_header("m_2020_01_31\n") is None
    assert parse_month_header("m_\uff12\uff10\uff12\uff10_01_31") is None


def test_exact_county_growth_keeps_a_null_county_and_growth_ranks_share_ties(spark):
    import datetime as dt

    from panelmart.operators.insights import county_growth
    from panelmart.operators.peers import growth_rank

    months = [dt.date(2020 + k // 12, k % 12 + 1, 28) for k in range(14)]
    rows = [("RX", c, m, 100.0 + k, True) for c in (None, "Elm County") for k, m in enumerate(months)]
    staged = spark.createDataFrame(rows, "state string, county string, month date, value double, is_focus_metro boolean")
    got = county_growth(staged, method="exact").collect()
    assert len(got) == 28
    last = {r.county: r.county_yoy for r in got if r.month == months[-1]}
    assert last == {None: pytest.approx(12 / 101), "Elm County": pytest.approx(12 / 101)}
    medians = [(g, m, base * (1 + k)) for g, base in (("a", 1.0), ("b", 2.0)) for k, m in enumerate(months)]
    medians += [("c", m, 5.0) for m in months]
    ranks = growth_rank(spark.createDataFrame(medians, "g string, month date, v double"), "g", "v").collect()
    assert {(r.g, r.yoy_rank) for r in ranks} == {("a", 1), ("b", 1), ("c", 3)}
