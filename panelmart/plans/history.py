"""Keep every release's values, stored once per change, so that old figures can be reproduced.

Downloads of a past release are gone once the next one is out. The history under ``root`` has a
folder ``release=n`` per release, which holds only the cells that the release changed, a row per
region: their ``months`` and what they ``held``, the new value or NULL where it withdrew one. A release is compared with the history, not with an
earlier download, and its folder is written whole, so a stopped run is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.config import DEFAULT_CONFIG, PanelConfig
from panelmart.functions.columns import safe_ratio
from panelmart.functions.periods import ID_COLUMNS, month_columns
from panelmart.operators.benchmark import tag_cohorts
from panelmart.operators.medians import exact_lower_median, stash
from panelmart.operators.reshape import CELLS, pack_periods
from panelmart.operators.staging import apply_floor, flag_geography
from panelmart.sources.tables import complete_parts, join


def _changes(spark: SparkSession, root: str, releases: list[int]) -> DataFrame:
    if not releases:
        return spark.createDataFrame([], "region_id long, release long, months array<date>, held array<double>")
    log = spark.read.option("basePath", root).parquet(*(join(root, f"release={r}") for r in releases))
    return log.select("region_id", F.col("release").cast("long").alias("release"), "months", "held")


def _by_region(parts: DataFrame) -> DataFrame:
    """``region_id`` with ``cells``, all its ``month, release, value`` in this order.

    A region's values travel as one array instead of a row per month. Where a release has several
    values for a month, the largest is the last of them.
    """
    gathered = parts.groupBy("region_id").agg(F.collect_set(F.struct("release", "months", "held")).alias("parts"))
    return gathered.selectExpr("region_id", """sort_array(flatten(transform(parts, p -> transform(p.months, (m, i) ->
        named_struct('month', m, 'release', p.release, 'value', nanvl(get(p.held, i), CAST(NULL AS DOUBLE))))))) AS cells""")


def add_release(wide: DataFrame, root: str, release: int) -> None:
    """Add the wide table ``wide`` to the history as number ``release``: the next one, or the last one again.

    Exact copies of a row count once; NULL and NaN are no value. Of rows that differ under one
    region id the largest value of a month counts.
    """
    spark = wide.sparkSession
    known = complete_parts(spark, root, "release")
    latest = known[-1] if known else release - 1
    if release not in (latest, latest + 1):
        raise ValueError(f"the history ends with release {latest}; release {release} cannot follow it")
    months = month_columns(wide.columns, ID_COLUMNS, "table")
    dates = F.expr("array(" + ", ".join(f"DATE'{day.isoformat()}'" for _, day in months) + ")")
    now = pack_periods(wide, ["region_id"], months).select("region_id", F.lit(release).cast("long").alias("release"), dates.alias("months"), F.col(CELLS).alias("held"))
    cells = _by_region(now.union(_changes(spark, root, [r for r in known if r < release])))
    once = cells.selectExpr("region_id", """filter(cells, (c, i) ->
        NOT (get(cells, i + 1).month <=> c.month AND get(cells, i + 1).release <=> c.release)) AS cells""")
    new = f"IF(c.release = {release}, c.value, NULL)"
    old = f"IF(c.release < {release}, c.value, IF(get(cells, i - 1).month <=> c.month, get(cells, i - 1).value, NULL))"
    changed = once.selectExpr("region_id", f"""transform(
        filter(cells, (c, i) -> NOT get(cells, i + 1).month <=> c.month AND NOT {new} <=> {old}),
        c -> named_struct('month', c.month, 'value', {new})) AS changed""")
    changed.selectExpr("region_id", "changed.month AS months", "changed.value AS held").write.mode("overwrite").parquet(join(root, f"release={release}"))


def values_as_of(spark: SparkSession, root: str, release: int) -> DataFrame:
    """``region_id, month, value``: exactly the cells with a value that ``release`` had."""
    if release not in complete_parts(spark, root, "release"):
        raise ValueError(f"release {release} is not in the history")
    runs = value_runs(spark, root).where(F.lit(release).between(F.col("first_release"), F.col("last_release")))
    return runs.select("region_id", "month", "value")


def value_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every value with the unbroken run of releases that held it, as ``first_release`` to ``last_release``."""
    known = complete_parts(spark, root, "release")
    runs = _by_region(_changes(spark, root, known)).selectExpr("region_id", f"""transform(cells, (c, i) -> named_struct(
        'month', c.month, 'value', c.value, 'first_release', c.release,
        'last_release', IF(get(cells, i + 1).month <=> c.month, get(cells, i + 1).release - 1, {max(known, default=0)}L))) AS runs""")
    # The outer form, as the plain one would add a filter that builds the arrays again.
    return runs.selectExpr("region_id", "inline_outer(runs)").where("value is not null")


def headline_vintages(runs: DataFrame, wide: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The exact cohort medians of every month as each release showed them, and how far they moved since.

    ``runs`` are the history's ``value_runs``; ``wide`` says where each region lies.
    ``revision`` compares with the latest release's median, which is NULL where it has none.
    """
    places = wide.select(F.col("region_id").cast("long").alias("region_id"), "state", "metro", F.lit(True).alias("placed")).dropDuplicates(["region_id"])
    # The runs lie by region already; a hash join neither moves nor sorts them.
    flagged = flag_geography(runs.join(places.hint("shuffle_hash"), "region_id", "left"), cfg.focus_state, cfg.focus_prefix)
    # Stored once per run of releases, not once per release.
    cells = stash(flagged.select("month", "value", "first_release", "last_release", "is_focus_state", "is_focus_metro", "placed"))
    shown = tag_cohorts(apply_floor(cells.where("placed"), cfg.floor), "first_release", "last_release").select(
        F.explode(F.sequence("first_release", "last_release")).alias("release"), "month", "cohort", "value"
    )
    keys = ["month", "cohort"]
    medians = exact_lower_median(shown, ["release", *keys], "value", "median_value", few_groups=True, is_stored=True)
    latest = cells.agg(F.max("last_release").alias("latest"))
    current = F.max(F.when(F.col("release") == F.col("latest"), F.col("median_value"))).over(Window.partitionBy(*keys))
    return medians.join(F.broadcast(latest)).withColumn("current_median", current).select(
        "release", *keys, "median_value", "current_median", (safe_ratio("current_median", "median_value") - 1.0).alias("revision")
    )
