"""Dashboard datasets: latest-month views, county trends, boom multiples, gaps and indexes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions.columns import safe_ratio, strip_literal
from panelmart.operators.growth import series_window
from panelmart.operators.medians import group_medians


def latest_period(df: DataFrame, as_of: str | dt.date | None = None, month: str = "month") -> DataFrame:
    """Rows of the latest month present (or of ``as_of``); nothing is carried forward.

    The latest month is a one-row aggregate joined back as a broadcast left-semi join, so
    the frame is never funnelled through one partition.
    """
    if as_of is not None:
        day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        return df.where(F.col(month) == F.lit(day))
    latest = df.agg(F.max(month).alias(month))
    return df.join(F.broadcast(latest), month, "left_semi").select(*df.columns)


def select_area(
    df: DataFrame, filters: dict[str, str], mode: str = "filter", flag: str = "is_selected"
) -> DataFrame:
    """Rows matching every ``column == value`` exactly (NULL never matches), or a flag column."""
    cond = None
    for col, val in filters.items():
        c = F.col(col) == F.lit(val)
        cond = c if cond is None else cond & c
    if mode == "filter":
        return df.where(cond)
    if mode == "flag":
        return df.withColumn(flag, F.coalesce(cond, F.lit(False)))
    raise ValueError(f"unknown mode {mode!r}; use 'filter' or 'flag'")


def enrich_counties(df: DataFrame, lookup: DataFrame, suffix: str = " County") -> DataFrame:
    """Adds ``county_label`` and ``is_core_county`` from a county lookup.

    The label is the lookup's when the county is listed, else the name with every ``suffix``
    removed; a NULL county gives a NULL label and a false flag. The lookup is a small
    dimension table; the planner broadcasts it by its measured size.
    """
    lk = lookup.select(F.col("county").alias("_lk_county"), F.col("county_label").alias("_lk_label"))
    joined = df.join(lk, df["county"] == lk["_lk_county"], "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(F.col("_lk_label"), strip_literal(df["county"], suffix)).alias("county_label"),
        F.coalesce(F.col("_lk_county").isNotNull(), F.lit(False)).alias("is_core_county"),
    )


def latest_growth_by_zip(growth: DataFrame, lookup: DataFrame) -> DataFrame:
    """Map table: each focus-metro zip's value, growth and county label in the latest focus month."""
    focus = growth.where(F.col("is_focus_metro"))
    latest = latest_period(focus.select("zip_code", "county", "month", "value", "yoy_growth"))
    labelled = enrich_counties(latest, lookup)
    return labelled.select("zip_code", "month", "county", "county_label", "value", "yoy_growth")


def county_growth(staged: DataFrame, lag: int = 12, method: str = "approx", accuracy: int = 10000) -> DataFrame:
    """Monthly median per focus-metro county and the growth of that median over ``lag`` rows.

    Counties are keyed by (state, county): county names repeat across states. A NULL county
    forms its own group.
    """
    focus = staged.where(F.col("is_focus_metro"))
    med = group_medians(
        focus, ["state", "county", "month"], "value", method=method, name="county_median", accuracy=accuracy
    )
    prior = F.lag("county_median", lag).over(series_window(["state", "county"]))
    return med.select(
        "state",
        "county",
        "month",
        "county_median",
        safe_ratio(F.col("county_median") - prior, prior).alias("county_yoy"),
    )


def off_peak(series: DataFrame, keys: Sequence[str] = ("state", "county"), value: str = "county_median") -> DataFrame:
    """Each key's latest value against its all-time peak; the earliest month wins a tied peak.

    Worst first: the most negative distance from peak leads.
    """
    keys = list(keys)
    out = series.groupBy(*keys).agg(
        F.max("month").alias("latest_month"),
        F.max_by(value, "month").alias("latest_median"),
        F.min_by("month", F.struct(-F.col(value), F.col("month"))).alias("peak_month"),
        F.max(value).alias("peak_median"),
    )
    out = out.withColumn("off_peak", safe_ratio("latest_median", "peak_median") - F.lit(1.0))
    return out.select(
        *keys, "latest_month", "latest_median", "peak_month", "peak_median", "off_peak"
    ).orderBy(F.asc("off_peak"), *[F.asc(k) for k in keys])


def kpi_snapshot(
    benchmark: DataFrame,
    peaks: DataFrame,
    state: str,
    county: str,
    top_n: int,
) -> DataFrame:
    """Latest-month headline figures plus one county's distance from its peak (NULL if absent)."""
    latest = latest_period(benchmark).withColumn("county", F.lit(county))
    one = peaks.where((F.col("state") == F.lit(state)) & (F.col("county") == F.lit(county))).select(
        "county", F.col("off_peak").alias("county_off_peak")
    )
    joined = latest.join(F.broadcast(one), "county", "left")
    return joined.select(
        "month",
        "focus_median",
        "focus_yoy",
        "focus_rank",
        F.lit(int(top_n)).cast("bigint").alias("top_n"),
        "national_median",
        "county",
        "county_off_peak",
    )


def growth_multiple(
    staged: DataFrame, base_month: str, as_of: str | None = None, keep: Sequence[str] = ("county",)
) -> DataFrame:
    """Per focus-metro zip: value in ``base_month``, latest value and their multiple.

    ``as_of`` defaults to the latest month of the focus rows. Zips missing either end are
    left out. One shuffle by zip joins the two ends.
    """
    focus = staged.where(F.col("is_focus_metro")).select("zip_code", *keep, "month", "value")
    base_day = dt.date.fromisoformat(base_month)
    base = focus.where(F.col("month") == F.lit(base_day)).select(
        "zip_code", F.col("value").alias("base_value")
    )
    latest = latest_period(focus, as_of).select(
        "zip_code", *keep, F.col("value").alias("latest_value")
    )
    both = latest.join(base, "zip_code", "inner")
    return both.select(
        "zip_code",
        *keep,
        "base_value",
        "latest_value",
        safe_ratio("latest_value", "base_value").alias("multiple"),
    )


def _tier_label(edge: float, side: str) -> str:
    return f"{side}_{int(edge // 1000)}k"


def multiple_by_tier(
    multiples: DataFrame,
    edges: tuple[float, float] = (150000.0, 300000.0),
    thresholds: tuple[float, float] = (3.0, 4.0),
) -> DataFrame:
    """Mean multiple per starting-price tier and counts of zips past each threshold.

    Both edges are strict; the middle tier holds the rest. "Tripled" includes "quadrupled".
    """
    lo, hi = edges
    tier = (
        F.when(F.col("base_value") < F.lit(lo), F.lit(_tier_label(lo, "under")))
        .when(F.col("base_value") > F.lit(hi), F.lit(_tier_label(hi, "over")))
        .otherwise(F.lit("middle"))
    )
    t3, t4 = thresholds
    return (
        multiples.withColumn("tier", tier)
        .groupBy("tier")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("zips"),
            F.avg("multiple").alias("mean_multiple"),
            F.count_if(F.col("multiple") >= F.lit(t3)).cast("bigint").alias("tripled"),
            F.count_if(F.col("multiple") >= F.lit(t4)).cast("bigint").alias("quadrupled"),
        )
    )


def indexed_trend(long: DataFrame, geographies: Sequence[str], base: float = 100.0) -> DataFrame:
    """Chosen series rebased to ``base`` at each series' first month, on one shared axis."""
    rows = long.where(F.col("geography").isin(list(geographies)))
    first = F.first("value").over(
        Window.partitionBy("geography").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.select(
        "geography", "month", "value", (safe_ratio("value", first) * F.lit(float(base))).alias("index")
    )


def coverage_summary(staged: DataFrame) -> DataFrame:
    """One row for the focus metro: distinct counties and zips, first and last month."""
    focus = staged.where(F.col("is_focus_metro"))
    return focus.agg(
        F.count_distinct("county").cast("bigint").alias("counties"),
        F.count_distinct("zip_code").cast("bigint").alias("zips"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )



def area_highlight(
    latest_growth: DataFrame, multiples: DataFrame, peaks: DataFrame, area: dict[str, str]
) -> DataFrame:
    """One area followed through three datasets: ``dataset, state, county, zip_code, measure, is_selected``.

    The map keeps only the area's own zips; multiples and distances from peak keep every row, so
    that the area stands out among its peers.
    """
    columns = ["state", "county", "zip_code", "measure", "is_selected"]
    frames = {
        "map": select_area(latest_growth.withColumn("measure", F.col("yoy_growth")), area),
        "multiple": multiples.withColumn("measure", F.col("multiple")),
        "off_peak": peaks.withColumns({"measure": F.col("off_peak"), "zip_code": F.lit(None).cast("string")}),
    }
    tagged = [
        select_area(df, area, mode="flag").select(F.lit(name).alias("dataset"), *columns) for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def correction_spread(series: DataFrame, lookup: DataFrame, core_state: str) -> DataFrame:
    """Per month, how many core and outer counties are below their peak so far or falling.

    ``series`` holds ``county_median`` and ``county_yoy`` per state, county and month. A peak
    counts only months up to the row's own, so later months never change earlier figures. Rows
    without a county are left out; a county without growth yet is not falling.
    """
    core = lookup.select(F.col("county").alias("_core")).distinct()
    named = series.where(F.col("county").isNotNull())
    peak = F.max("county_median").over(series_window(["state", "county"]))
    judged = named.withColumn("_below", F.col("county_median") < peak).join(core, F.col("county") == F.col("_core"), "left")
    is_core = F.coalesce((F.col("state") == core_state) & F.col("_core").isNotNull(), F.lit(False))
    return judged.groupBy("month", is_core.alias("is_core_county")).agg(
        F.count(F.lit(1)).alias("counties"),
        F.count_if("_below").alias("below_peak"),
        F.count_if(F.col("county_yoy") < 0).alias("falling"),
    )
