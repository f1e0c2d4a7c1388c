"""What the long series tell: like-for-like trends, downturns, and what runs ahead of growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions.columns import safe_ratio
from panelmart.operators.benchmark import COHORTS, tag_cohorts
from panelmart.operators.growth import month_index, series_window


def matched_trend(staged: DataFrame, medians: DataFrame) -> DataFrame:
    """Per cohort and month, a trend from zips observed in consecutive months beside that of the median.

    A median moves when other zips join the data; the matched index does not. It starts at 100
    and moves by the geometric mean of the zips' changes since the cohort's previous month, each
    zip weighing the same. ``medians`` are the cohort medians of ``staged``.
    """
    own = series_window("zip_code")
    steps = staged.withColumns({"last_month": F.lag("month", 1).over(own), "step": F.log(F.col("value") / F.lag("value", 1).over(own))})
    tagged = tag_cohorts(steps, "last_month", "step")
    by_cohort = series_window("cohort")
    # A row per month and cohort: small, whatever the number of zips.
    calendar = tagged.select("cohort", "month").distinct().withColumn("before", F.lag("month", 1).over(by_cohort))
    matched = F.col("last_month") == F.col("before")
    moves = tagged.join(F.broadcast(calendar), ["cohort", "month"]).groupBy("cohort", "month").agg(
        F.count_if(matched).alias("matched_zips"), F.coalesce(F.avg(F.when(matched, F.col("step"))), F.lit(0.0)).alias("move")
    )
    indexed = moves.withColumn("matched_index", 100.0 * F.exp(F.sum("move").over(by_cohort)))
    long = medians.unpivot(["month"], list(COHORTS), "cohort", "median").where("median is not null")
    median_index = long.withColumn("median_index", safe_ratio("median", F.first("median").over(by_cohort)) * 100.0)
    return indexed.join(median_index, ["cohort", "month"]).select("cohort", "month", "matched_zips", "matched_index", "median_index")


def downturns(series: DataFrame, key: str = "metro", value: str = "metro_median") -> DataFrame:
    """Every unbroken run of a series below its highest value before: peak, trough, depth, length and recovery.

    Each row that reaches a new high, or the old one again, opens a stretch; the rows of the
    stretch after it are the downturn, and the next stretch opens with the recovery.
    """
    own = series_window(key)
    before = F.max(value).over(own.rowsBetween(Window.unboundedPreceding, -1))
    high = (F.col(value) >= F.coalesce(before, F.col(value))).cast("int")
    stretches = series.withColumn("high", high).withColumn("stretch", F.sum("high").over(own))
    below = F.col("high") == 0
    found = stretches.groupBy(key, "stretch").agg(
        F.min("month").alias("peak_month"), F.max(F.when(~below, F.col(value))).alias("peak_median"),
        F.min(F.when(below, F.struct(F.col(value).alias("value"), "month"))).alias("trough"), F.count_if(below).alias("months_below"),
    )
    recovered = F.lead("peak_month").over(Window.partitionBy(key).orderBy("stretch"))
    return found.withColumn("recovered_month", recovered).where("months_below > 0").select(
        key, "peak_month", "peak_median", F.col("trough.month").alias("trough_month"), F.col("trough.value").alias("trough_median"),
        (safe_ratio("trough.value", "peak_median") - 1.0).alias("depth"), "months_below", "recovered_month",
    )


def lead_relation(df: DataFrame, key: str, signal: str, outcome: str, longest: int = 24) -> DataFrame:
    """How ``signal`` relates to the same key's ``outcome`` 0 to ``longest`` calendar months later.

    One row per lead: pairs, keys among them, Pearson correlation and least-squares slope. These
    are NULL with fewer than two pairs or without variation.
    """
    leads = df.sparkSession.range(longest + 1).select(F.col("id").alias("lead_months"))
    early = df.where(F.col(signal).isNotNull()).select(key, F.col(signal).alias("x"), F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("lead"), month_index().alias("m"))
    late = df.where(F.col(outcome).isNotNull()).select(key, F.col(outcome).alias("y"), month_index().alias("at"))
    pairs = early.withColumn("at", F.col("m") + F.col("lead")).join(late, [key, "at"])
    varies = lambda c: F.min(c) < F.max(c)
    found = pairs.groupBy("lead").agg(
        F.count("*").alias("pairs"), F.count_distinct(key).alias("keys"),
        F.when(varies("x") & varies("y"), F.corr("x", "y")).alias("correlation"), F.when(varies("x"), F.covar_pop("x", "y") / F.var_pop("x")).alias("slope"),
    )
    none = F.lit(0).cast("long")
    return leads.join(found, F.col("lead_months") == F.col("lead"), "left").select(
        "lead_months", F.coalesce("pairs", none).alias("pairs"), F.coalesce("keys", none).alias("keys"), "correlation", "slope"
    )
