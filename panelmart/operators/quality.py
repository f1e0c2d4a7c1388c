"""Validation as distributed jobs: every check is an aggregate, only the report is small.

Each check yields rows of ``check, status, actual, expected, detail``. ``FAIL`` fails the run;
``FLAG`` marks something to look at without failing it. Checks fail closed: a missing number
is a failure, not a pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.functions.columns import is_observed
from panelmart.functions.periods import month_column_name
from panelmart.operators.growth import step_change
from panelmart.operators.medians import exact_interpolated_median
from panelmart.sources.wide import dedupe_regions, read_periods

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("actual", T.DoubleType(), True),
        T.StructField("expected", T.DoubleType(), True),
        T.StructField("detail", T.StringType(), True),
    ]
)
REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)


class ValidationFailed(RuntimeError):
    """At least one check of a report is FAIL."""


def _day(m: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(m) if isinstance(m, str) else m


def _months_frame(spark: SparkSession, months: Sequence[str | dt.date]) -> DataFrame:
    """The requested months as a tiny frame; it holds parameters, not data."""
    schema = T.StructType([T.StructField("month", T.DateType(), False)])
    return spark.createDataFrame([(_day(m),) for m in months], schema)


def exact_spot_medians(
    wide: DataFrame, months: Sequence[str | dt.date], floor: float = 10000.0
) -> DataFrame:
    """Exact interpolated median of raw values above the floor for chosen months.

    Only the requested month columns are read. Copies of a region count once; NULL and NaN
    cells are skipped. A month with no value gets ``n_values = 0`` and a NULL median.
    """
    days = [_day(m) for m in months]
    spots = dedupe_regions(read_periods(wide, days, keep=("region_id",)))
    stack = F.array(
        *[F.struct(F.lit(d).alias("month"), F.col(month_column_name(d)).alias("value")) for d in days]
    )
    cells = spots.select(F.inline(stack)).where(is_observed("value") & (F.col("value") > F.lit(float(floor))))
    med = exact_interpolated_median(cells, ["month"], "value", "exact_median", few_groups=True)
    wanted = _months_frame(wide.sparkSession, days)
    out = wanted.join(med, "month", "left")
    return out.select(
        "month",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_values"),
        "exact_median",
    )


def spot_month_read(wide: DataFrame, months: Sequence[str | dt.date]) -> DataFrame:
    """One row per distinct region and requested month, empty cells included (NaN as NULL)."""
    days = [_day(m) for m in months]
    spots = dedupe_regions(read_periods(wide, days, keep=("region_id",)))
    stack = F.array(
        *[F.struct(F.lit(d).alias("month"), F.col(month_column_name(d)).alias("value")) for d in days]
    )
    cells = spots.select(F.col("region_id").cast("bigint").alias("region_id"), F.inline(stack))
    return cells.select(
        "region_id", "month", F.when(is_observed("value"), F.col("value")).alias("value")
    )


def _status(ok: Column, bad: str = "FAIL") -> Column:
    return F.when(ok, F.lit("PASS")).otherwise(F.lit(bad))


def reconcile_medians(
    exact: DataFrame, benchmark: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Exact spot medians against the benchmark's national median, to a relative tolerance.

    The denominator is the benchmark's value and the bound is inclusive. Any NULL fails.
    """
    mart = benchmark.groupBy("month").agg(F.max("national_median").alias("mart_median"))
    joined = exact.join(mart, "month", "left")
    rel = F.try_divide(F.abs(F.col("exact_median") - F.col("mart_median")), F.col("mart_median"))
    out = joined.select("month", "exact_median", "mart_median", rel.alias("rel_diff"))
    return out.withColumn(
        "status", _status(F.coalesce(F.col("rel_diff") <= F.lit(float(tolerance)), F.lit(False)))
    )


def median_accuracy_audit(
    approx: DataFrame,
    exact: DataFrame,
    cohorts: Sequence[str] = ("focus_median", "state_median", "national_median"),
    tolerance: float = 0.01,
) -> DataFrame:
    """Every month and cohort: approximate against exact median, PASS within the tolerance."""
    cols = list(cohorts)

    def longer(df: DataFrame, name: str) -> DataFrame:
        one = df.groupBy("month").agg(*[F.max(c).alias(c) for c in cols])
        return one.unpivot(["month"], cols, "cohort", name)

    joined = longer(approx, "approx_median").join(longer(exact, "exact_median"), ["month", "cohort"], "full")
    joined = joined.where(F.col("approx_median").isNotNull() | F.col("exact_median").isNotNull())
    rel = F.try_divide(F.abs(F.col("approx_median") - F.col("exact_median")), F.col("exact_median"))
    out = joined.select("month", "cohort", "approx_median", "exact_median", rel.alias("rel_diff"))
    return out.withColumn(
        "status", _status(F.coalesce(F.col("rel_diff") <= F.lit(float(tolerance)), F.lit(False)))
    )


def find_swings(extract: DataFrame, limit: float = 0.60, key: str = "zip_code") -> DataFrame:
    """Rows whose value moved more than ``limit`` from the key's previous row (strictly).

    Swings are flagged and exported, never deleted from the data.
    """
    changed = step_change(extract, key, "value").drop("prev_value")
    return changed.where(F.col("mom_change") > F.lit(float(limit)))


def row_count_checks(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """``extract, actual, expected, status`` for each (name, extract records, mart) triple.

    Both sides are one-row aggregates tagged and regrouped, so no join is needed.
    """
    frames = []
    for name, records, mart in pairs:
        frames.append(
            records.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("extract"), F.lit("actual").alias("side"), "n"
            )
        )
        frames.append(
            mart.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("extract"), F.lit("expected").alias("side"), "n"
            )
        )
    both = reduce(DataFrame.unionByName, frames).groupBy("extract").agg(
        F.max(F.when(F.col("side") == "actual", F.col("n"))).cast("bigint").alias("actual"),
        F.max(F.when(F.col("side") == "expected", F.col("n"))).cast("bigint").alias("expected"),
    )
    return both.withColumn(
        "status", _status(F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)))
    )


def report_rows_from_counts(counts: DataFrame, prefix: str = "rows_") -> DataFrame:
    """Row-count results as report rows."""
    return counts.select(
        F.concat(F.lit(prefix), F.col("extract")).alias("check"),
        "status",
        F.col("actual").cast("double").alias("actual"),
        F.col("expected").cast("double").alias("expected"),
        F.format_string("extract=%d mart=%d", F.col("actual"), F.col("expected")).alias("detail"),
    )


def report_rows_from_medians(recon: DataFrame, prefix: str = "median_") -> DataFrame:
    """Median reconciliation results as report rows."""
    return recon.select(
        F.concat(F.lit(prefix), F.date_format("month", "yyyy-MM-dd")).alias("check"),
        "status",
        F.col("exact_median").alias("actual"),
        F.col("mart_median").alias("expected"),
        F.concat_ws(
            " ",
            F.lit("exact vs mart, relative difference"),
            F.coalesce(F.format_number(F.col("rel_diff"), 6), F.lit("n/a")),
        ).alias("detail"),
    )


def swing_check(swings: DataFrame, limit: float = 0.60) -> DataFrame:
    """One report row: the swing count, PASS when zero, FLAG otherwise (never FAIL)."""
    n = swings.agg(F.count(F.lit(1)).alias("n"))
    return n.select(
        F.lit("swings").alias("check"),
        F.when(F.col("n") == 0, F.lit("PASS")).otherwise(F.lit("FLAG")).alias("status"),
        F.col("n").cast("double").alias("actual"),
        F.lit(None).cast("double").alias("expected"),
        F.format_string(f"%d rows moved more than {limit * 100:g}%% in one step", F.col("n")).alias("detail"),
    )


def core_county_check(enriched: DataFrame) -> DataFrame:
    """One report row: distinct zips in core counties. Informational, always PASS."""
    n = enriched.agg(
        F.count_distinct(F.when(F.col("is_core_county"), F.col("zip_code"))).alias("n")
    )
    return n.select(
        F.lit("core_counties").alias("check"),
        F.lit("PASS").alias("status"),
        F.col("n").cast("double").alias("actual"),
        F.lit(None).cast("double").alias("expected"),
        F.format_string("%d zips in core counties", F.col("n")).alias("detail"),
    )


def quality_report(checks: Sequence[DataFrame]) -> DataFrame:
    """All check rows in one table."""
    return reduce(DataFrame.unionByName, [c.select(*REPORT_COLUMNS) for c in checks])


def failed_checks(report: DataFrame) -> list[str]:
    """Names of FAIL checks; collects only the small report."""
    return [r["check"] for r in report.where(F.col("status") == "FAIL").select("check").collect()]


def assert_passed(report: DataFrame) -> DataFrame:
    """Raise ``ValidationFailed`` when any check is FAIL; FLAG does not fail the run."""
    failed = failed_checks(report)
    if failed:
        raise ValidationFailed(f"checks failed: {', '.join(failed)}")
    return report
