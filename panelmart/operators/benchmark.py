"""The monthly benchmark: cohort medians plus the focus metro's growth rank among its peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.config import DEFAULT_CONFIG, PanelConfig
from panelmart.functions.columns import prefix_match
from panelmart.operators.medians import approx_median, exact_interpolated_median, exact_lower_median
from panelmart.operators.peers import group_sizes, metro_growth_rank, metro_monthly_medians, top_groups

COHORTS = ("focus_median", "state_median", "national_median")
BENCHMARK_COLUMNS = (
    "month",
    "focus_median",
    "state_median",
    "national_median",
    "focus_yoy",
    "focus_rank",
)


def tag_cohorts(staged: DataFrame, *keep: str) -> DataFrame:
    """``month``, ``value``, ``keep`` and ``cohort``, once for each cohort that a row is in."""
    tags = F.array_compact(
        F.array(
            F.when(F.col("is_focus_metro"), F.lit(COHORTS[0])),
            F.when(F.col("is_focus_state"), F.lit(COHORTS[1])),
            F.lit(COHORTS[2]),
        )
    )
    return staged.select("month", "value", *keep, F.explode(tags).alias("cohort"))


def cohort_medians(staged: DataFrame, method: str = "approx", accuracy: int = 10000, is_stored: bool = False) -> DataFrame:
    """Per month, the medians of the focus metro, the focus state and all zips.

    A NULL flag means "not in the cohort"; zips without a metro still count for state and
    nation. ``approx`` computes all three sketches in one aggregation pass; ``exact`` (or
    ``discrete``) tags each row with its cohorts and selects exact lower medians per (month,
    cohort); ``interpolated`` averages the two middle values of an even-sized cohort.
    ``is_stored`` says that ``staged`` is cheap to read again, so that exact medians need no copy.
    """
    if method == "approx":
        v = F.col("value")
        return staged.groupBy("month").agg(
            approx_median(F.when(F.col("is_focus_metro"), v), accuracy).alias("focus_median"),
            approx_median(F.when(F.col("is_focus_state"), v), accuracy).alias("state_median"),
            approx_median(v, accuracy).alias("national_median"),
        )
    if method not in ("exact", "discrete", "interpolated"):
        raise ValueError(f"unknown median method {method!r}; use approx, exact, discrete or interpolated")
    tagged = tag_cohorts(staged)
    # Groups are months times three cohorts: a bound that does not grow with the data.
    pick = exact_interpolated_median if method == "interpolated" else exact_lower_median
    med = pick(tagged, ["month", "cohort"], "value", "median", few_groups=True, is_stored=is_stored)
    return med.groupBy("month").agg(
        *[F.max(F.when(F.col("cohort") == F.lit(c), F.col("median"))).alias(c) for c in COHORTS]
    )


def attach_focus_rank(medians: DataFrame, ranked: DataFrame, prefix: str) -> DataFrame:
    """Left-join each month to the ranked rows of metros starting with ``prefix``.

    Ranking happens over all peers first; picking the focus metro afterwards keeps its real
    rank. Months without a ranked focus row keep NULL growth and rank; a prefix matching two
    ranked metros gives that month two rows.
    """
    focus = ranked.where(prefix_match("metro", prefix)).select(
        "month", F.col("metro_yoy").alias("focus_yoy"), F.col("yoy_rank").alias("focus_rank")
    )
    return medians.join(focus, "month", "left").select(*BENCHMARK_COLUMNS)


def benchmark_mart(
    staged: DataFrame,
    cfg: PanelConfig = DEFAULT_CONFIG,
    method: str = "approx",
    sizes: DataFrame | None = None,
    medians: DataFrame | None = None,
) -> DataFrame:
    """One row per month: three cohort medians and the focus metro's growth and peer rank.

    ``sizes`` is the zip count per metro, if it is known already; otherwise ``staged`` is counted.
    ``medians`` are the cohorts' medians, if they were made already.
    """
    if medians is None:
        medians = cohort_medians(staged, method, cfg.median_accuracy)
    top = top_groups(sizes if sizes is not None else group_sizes(staged), cfg.top_n)
    ranked = metro_growth_rank(metro_monthly_medians(staged, top, method, cfg.median_accuracy), cfg.lag)
    return attach_focus_rank(medians, ranked, cfg.focus_prefix)
