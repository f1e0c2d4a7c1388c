"""Keep the stored growth mart up to date by redoing only the zips that a release changed.

The publisher revises history with every release, yet most zips stay as they were. The store
under ``root`` has two parts:

- ``rows/batch=n/area=...``: mart rows in one folder per state, written by the n-th refresh;
- ``digests/batch=n``: after the n-th refresh, what every zip's rows were made from, and which
  batch holds its state's rows.

A refresh writes the rows of the states it touches first and the digests last, so the digests
commit it. A run that stops before has changed nothing, and the next one does its work again
under the same number. States without a changed zip keep their files, and earlier batches stay
readable for whoever still reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.config import DEFAULT_CONFIG, PanelConfig
from panelmart.functions.columns import pad_zip
from panelmart.functions.periods import ID_COLUMNS, month_columns
from panelmart.operators.growth import GROWTH_MART_COLUMNS, growth_mart
from panelmart.operators.reshape import pack_periods, unpack_periods
from panelmart.operators.revisions import changed_zips, zip_digests
from panelmart.operators.staging import stage
from panelmart.sources.tables import complete_parts, join, materialize

_ROWS = (
    "zip_code string, state string, metro string, county string, is_focus_state boolean, is_focus_metro boolean, month date, "
    "value double, prior_value double, yoy_growth double, rolling_mean double, index_vs_start double, area string"
)


def _area() -> Column:
    """The state's folder. Folder names cannot tell NULL from empty text, so none is left empty."""
    return F.concat(F.lit("state "), F.coalesce("state", F.lit("")))


def _digests(spark: SparkSession, root: str) -> DataFrame | None:
    batches = complete_parts(spark, join(root, "digests"), "batch")
    return spark.read.parquet(join(root, "digests", f"batch={batches[-1]}")) if batches else None


def stored_growth(spark: SparkSession, root: str) -> DataFrame:
    """The growth mart as the last finished refresh left it."""
    digests = _digests(spark, root)
    if digests is None:
        raise FileNotFoundError(f"{root}: no growth mart has been stored yet")
    return _rows(spark, root, digests)


def _rows(spark: SparkSession, root: str, digests: DataFrame) -> DataFrame:
    """Rows of every state from the batch that holds it; all other folders are pruned from the scan."""
    held: dict[int, list[str]] = {}
    for row in digests.select("batch", _area().alias("area")).distinct().collect():
        held.setdefault(row["batch"], []).append(row["area"])
    rows = spark.createDataFrame([], _ROWS)
    for batch, areas in sorted(held.items()):
        rows = rows.union(spark.read.schema(_ROWS).parquet(join(root, "rows", f"batch={batch}")).where(F.col("area").isin(areas)))
    return rows.select(*GROWTH_MART_COLUMNS)


def changed_growth(wide: DataFrame, changed: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG, task_rows: int = 500_000) -> DataFrame:
    """Growth mart rows of the zips in ``changed`` (``zip_code, state``), each state's in few tasks.

    A region moves as one wide row, many times smaller than its mart rows, and is unpivoted where
    it will be written. A zip found in several states is placed by the first of them, since its
    windows need all its rows. A task gets about ``task_rows`` rows.
    """
    months = month_columns(wide.columns, ID_COLUMNS, "zip table")
    regions = pack_periods(wide, ["region_id", "region_name", "state", "metro", "county_name"], months)
    regions = regions.withColumn("zip_code", pad_zip("region_name")).withColumnRenamed("county_name", "county")
    homes = changed.groupBy("zip_code").agg(F.min(_area()).alias("home"))
    tasks = 1 + changed.count() * len(months) // task_rows
    placed = regions.join(homes, "zip_code").dropDuplicates().repartitionByRange(tasks, "home", "zip_code")
    panel = unpack_periods(placed, ["zip_code", "state", "metro", "county", "home"], months)
    return growth_mart(stage(panel, cfg, keep=["home"]), cfg, key=["home", "zip_code"])


def refresh_growth(wide: DataFrame, root: str, cfg: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring the mart under ``root`` to the release ``wide``; returns it with ``is_refreshed``.

    The first call builds the whole mart. Later ones compare every zip's digest with the stored
    one, compute windows only for the zips that differ, and rewrite only their states, taking
    the other zips' rows of those states from the store. ``is_refreshed`` marks the zips that
    were redone. ``cfg`` must stay the same between calls.
    """
    spark = wide.sparkSession
    before = _digests(spark, root)
    number = 1 + max(complete_parts(spark, join(root, "digests"), "batch"), default=0)
    now = materialize(zip_digests(wide), join(root, "compared", f"batch={number}"))
    old = before.select(*now.columns) if before is not None else now.limit(0)
    changed = materialize(changed_zips(now, old), join(root, "changed", f"batch={number}"))
    zips = changed.select("zip_code").distinct()
    # A zip that moved to another state takes both along.
    touched = changed.select("state").distinct()

    rows = changed_growth(wide, changed, cfg).withColumn("area", _area())
    if before is not None:
        same_state = lambda r, t: r["state"].eqNullSafe(t["state"])
        kept = _rows(spark, root, before)
        kept = kept.join(touched, same_state(kept, touched), "left_semi").join(zips, "zip_code", "left_anti")
        # Few files per state, yet a state with much of the data is split over many tasks.
        rows = rows.union(kept.select(*GROWTH_MART_COLUMNS, _area().alias("area")).hint("rebalance", "area"))
    rows.write.mode("overwrite").partitionBy("area").parquet(join(root, "rows", f"batch={number}"))

    batch = F.lit(number)
    if before is not None:
        places = before.select("state", "batch").distinct().withColumnsRenamed({"state": "_state", "batch": "_batch"})
        touched = touched.select(F.col("state").alias("_touched"), F.lit(True).alias("_again"))
        now = now.join(F.broadcast(touched), F.col("state").eqNullSafe(F.col("_touched")), "left").join(
            F.broadcast(places), F.col("state").eqNullSafe(F.col("_state")), "left"
        )
        batch = F.when(F.col("_again"), number).otherwise(F.col("_batch"))
    digests = materialize(now.select("zip_code", "state", "digest", batch.cast("int").alias("batch")), join(root, "digests", f"batch={number}"))
    redone = zips.withColumn("is_refreshed", F.lit(True))
    # Only what this refresh wrote can hold such zips, so the rest of the mart stays out of the join.
    written = _rows(spark, root, digests.where(F.col("batch") == number)).join(redone, "zip_code", "left")
    written = written.select(*GROWTH_MART_COLUMNS, F.coalesce("is_refreshed", F.lit(False)).alias("is_refreshed"))
    return written.union(_rows(spark, root, digests.where(F.col("batch") != number)).withColumn("is_refreshed", F.lit(False)))
