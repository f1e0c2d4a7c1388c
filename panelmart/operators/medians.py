"""Medians per group, approximate or exact, without gathering a group into one task.

Approximate medians use Spark's mergeable quantile sketch (``percentile_approx``): each task
keeps a bounded summary per group and summaries merge after the shuffle, with a rank error of
at most ``1 / accuracy``.

Exact order statistics use histogram refinement. A built-in exact percentile keeps every
distinct value of a group in one hash map on one task, so one hot group (all zips of a month,
or a metro holding a third of the rows) would land on a single executor. Here each pass only
counts rows per (group, bucket), which map-side aggregation shrinks before the shuffle:

1. bucket every value on a fixed logarithmic grid, count rows per bucket and keep the one
   bucket per group that holds the wanted rank;
2. re-bucket only that bucket's rows on a linear grid between its smallest and largest value,
   again keeping the bucket holding the rank;
3. count the distinct values left in it and take the one that holds the rank.

Bucketing is monotone in the value, so the rank of a bucket's rows is the rows below it plus
their order inside it. The answer is exact and does not depend on partitioning or row order.

Counting shrinks only groups with many rows in a task. Many small groups (the months of every
metro) would cross the network in each pass, so they are moved once and ranked by a window.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RankRule = Callable[[Column], Column]


def lower_rank(n: Column) -> Column:
    """Rank of the lower median: the smallest v with at least half the rows at or below it."""
    return F.floor((n + F.lit(1)) / F.lit(2))


def upper_rank(n: Column) -> Column:
    """Rank of the upper middle row (equal to the lower one when n is odd)."""
    return F.floor(n / F.lit(2)) + F.lit(1)


def _log_bucket(v: Column, cells_per_octave: int) -> Column:
    """Monotone bucket on a logarithmic grid (``cells_per_octave`` cells per power of two)."""
    mag = F.least(F.greatest(F.log2(F.abs(v)), F.lit(-1100.0)), F.lit(1100.0))
    cell = F.floor(mag * F.lit(float(cells_per_octave))) + F.lit(1100 * cells_per_octave + 1)
    return F.when(v > 0, cell).when(v < 0, -cell).otherwise(F.lit(0).cast("bigint"))


def _keep_target_bucket(hist: DataFrame, gkeys: list[str]) -> DataFrame:
    """Per group and target, the bucket whose running count first reaches the target rank."""
    w = Window.partitionBy(*gkeys).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = hist.withColumn("_cum", F.col("_below0") + F.sum("_c").over(w))
    hit = ranked.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
    return hit.select(
        *gkeys, "_n", "_k", (F.col("_cum") - F.col("_c")).alias("_below"), "_lo", "_hi", "_c"
    )


def stash(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in shared storage and scan it back.

    Unlike an eager ``checkpoint()``, which computes its input twice (once to count, once to
    write) unless it is cached, this computes it once. The folder is the one the session names
    for checkpoints, or else its warehouse, where jobs keep their outputs too.
    """
    spark = df.sparkSession
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    root = root or spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{root.rstrip('/')}/panelmart-stash/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], small: bool = False) -> DataFrame:
    """Inner join in which NULL keys match each other; the keys stay once."""
    other = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    same = F.lit(True)
    for key in keys:
        same &= left[key].eqNullSafe(other[f"_r_{key}"])
    return left.join(F.broadcast(other) if small else other, same).drop(*[f"_r_{key}" for key in keys])


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, RankRule],
    buckets: int = 4096,
    cells_per_octave: int = 64,
    few_groups: bool = False,
    window_rows: int = 1 << 20,
    is_stored: bool = False,
) -> DataFrame:
    """Exact order statistics per group: ``keys..., n, <name>...`` for each rank rule.

    ``ranks`` maps an output name to a rule giving a 1-based rank from the group size ``n``.
    Rows whose value is NULL or NaN must be removed by the caller. Groups without rows are
    absent; a NULL key is a group like any other.

    The narrow ``(keys, value)`` input is written once, since several passes read it. Groups of
    up to ``window_rows`` rows are sorted in a window. Larger ones, and the few that share a
    hash with them, are counted in three passes. So is everything with ``few_groups``, which says
    that the number of groups has a known small bound. ``is_stored`` says that ``df`` is cheap to
    read again from stored files, and need not be written.
    """
    keys = list(keys)
    base = df.select(*keys, F.col(value).cast("double").alias("_v"))
    base = base if is_stored else stash(base)
    if few_groups:
        return _refined(base, keys, ranks, buckets, cells_per_octave, few_groups)
    # Rows are counted by a hash of their group: a short table, whatever the number of groups.
    part = F.pmod(F.xxhash64(*keys), F.lit(1 + 8 * base.count() // window_rows))
    crowded = [r["part"] for r in base.groupBy(part.alias("part")).count().where(F.col("count") > window_rows).collect()]
    if not crowded:
        return _sorted(base, keys, ranks)
    return _sorted(base.where(~part.isin(crowded)), keys, ranks).unionByName(
        _refined(base.where(part.isin(crowded)), keys, ranks, buckets, cells_per_octave, few_groups)
    )


def _sorted(base: DataFrame, keys: list[str], ranks: Mapping[str, RankRule]) -> DataFrame:
    """Order statistics of groups small enough to be sorted in one task."""
    group = Window.partitionBy(*keys)
    ranked = base.select(*keys, "_v", F.row_number().over(group.orderBy("_v")).alias("_r"), F.count(F.lit(1)).over(group).alias("_n"))
    return ranked.groupBy(*keys).agg(
        F.max("_n").alias("n"), *[F.max(F.when(F.col("_r") == rule(F.col("_n")), F.col("_v"))).alias(name) for name, rule in ranks.items()]
    )


def _refined(
    base: DataFrame, keys: list[str], ranks: Mapping[str, RankRule], buckets: int, cells_per_octave: int, few_groups: bool
) -> DataFrame:
    """Order statistics of groups of any size, by counting in ever finer buckets.

    The first pass counts values on a logarithmic grid (1.1% wide cells by default), the second
    splits the cell with the wanted rank into ``buckets`` equal ones, and the last ranks the
    distinct values of one of those by their counts. Every pass combines counts before its
    shuffle, so a group may hold any share of the rows, and repeated values cost nothing.

    Set ``few_groups`` when the number of groups has a known small bound (months, or the top-N
    peers times months): the per-group bucket table is then broadcast to the scan instead of
    shuffling the input. Otherwise the planner picks the join from measured sizes.
    """
    gkeys = [*keys, "_t"]
    counted = [F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")]

    hist = base.groupBy(*keys, _log_bucket(F.col("_v"), cells_per_octave).alias("_b")).agg(*counted)
    hist = hist.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    targets = F.array(
        *[
            F.struct(F.lit(name).alias("_t"), rule(F.col("_n")).cast("bigint").alias("_k"))
            for name, rule in ranks.items()
        ]
    )
    hist = hist.withColumn("_tk", F.explode(targets)).select(
        *keys, "_b", "_c", "_lo", "_hi", "_n", "_tk._t", "_tk._k", F.lit(0).cast("bigint").alias("_below0")
    )
    target = _keep_target_bucket(hist, gkeys)

    def within(chosen: DataFrame) -> DataFrame:
        return _join(base, chosen, keys, few_groups).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))

    open_ = target.where(F.col("_hi") > F.col("_lo")).select(*gkeys, "_n", "_k", F.col("_below").alias("_below0"), "_lo", "_hi")
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(buckets))
    cell = F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(buckets - 1))
    split = within(open_).groupBy(*gkeys, "_n", "_k", "_below0", cell.alias("_b")).agg(*counted)
    finer = _keep_target_bucket(split, gkeys)

    values = within(finer.where(F.col("_hi") > F.col("_lo"))).groupBy(*gkeys, "_n", "_k", F.col("_below").alias("_below0"), F.col("_v").alias("_b")).agg(*counted)
    picked = reduce(
        DataFrame.unionByName,
        [
            t.where(F.col("_hi") == F.col("_lo")).select(*gkeys, "_n", F.col("_lo").alias("_v"))
            for t in (target, finer, _keep_target_bucket(values, gkeys))
        ],
    )
    return picked.groupBy(*keys).agg(
        F.max("_n").cast("bigint").alias("n"),
        *[F.max(F.when(F.col("_t") == F.lit(name), F.col("_v"))).alias(name) for name in ranks],
    )


def exact_lower_median(
    df: DataFrame, keys: Sequence[str], value: str = "value", name: str = "median", few_groups: bool = False, is_stored: bool = False
) -> DataFrame:
    """``keys..., n, <name>``: the smallest value with at least half the group's rows at or below it."""
    return order_statistics(df, keys, value, {name: lower_rank}, few_groups=few_groups, is_stored=is_stored)


def exact_interpolated_median(
    df: DataFrame, keys: Sequence[str], value: str = "value", name: str = "median", few_groups: bool = False, is_stored: bool = False
) -> DataFrame:
    """``keys..., n, <name>``: the middle value, or the mean of the two middle values for even n."""
    stats = order_statistics(
        df, keys, value, {"_lo_mid": lower_rank, "_hi_mid": upper_rank}, few_groups=few_groups, is_stored=is_stored
    )
    return stats.select(
        *keys, "n", ((F.col("_lo_mid") + F.col("_hi_mid")) / F.lit(2.0)).alias(name)
    )


def approx_median(value: str | Column, accuracy: int = 10000) -> Column:
    """Sketch-based median of a column; NULLs are ignored and an empty group gives NULL."""
    return F.percentile_approx(value, 0.5, accuracy)


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    method: str = "approx",
    name: str = "median",
    count_name: str | None = None,
    accuracy: int = 10000,
    few_groups: bool = False,
) -> DataFrame:
    """Median of ``value`` per group.

    ``approx``: the sketch, within ``1 / accuracy`` in rank. ``exact`` (or ``discrete``): the
    lower median, a value of the group. ``interpolated``: the mean of the two middle values
    for an even count.
    """
    keys = list(keys)
    if method == "approx":
        aggs = [approx_median(value, accuracy).alias(name)]
        if count_name:
            aggs.append(F.count(F.lit(1)).alias(count_name))
        return df.groupBy(*keys).agg(*aggs)
    if method in ("exact", "discrete", "interpolated"):
        pick = exact_interpolated_median if method == "interpolated" else exact_lower_median
        out = pick(df, keys, value, name, few_groups=few_groups)
        cols = [*keys, name]
        if count_name:
            cols.append(F.col("n").alias(count_name))
        return out.select(*cols)
    raise ValueError(f"unknown median method {method!r}; use approx, exact, discrete or interpolated")
