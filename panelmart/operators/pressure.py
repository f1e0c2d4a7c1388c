"""Seller pressure: zip value growth beside metro market series that spell metros differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.functions.columns import relative_change
from panelmart.operators.growth import series_window


def short_metro_name(name: Column) -> Column:
    """The first city of a metro with its state part: ``A-B, ST-SU`` becomes ``A, ST-SU``."""
    states = F.when(name.contains(","), F.concat(F.lit(","), F.substring_index(name, ",", -1))).otherwise("")
    cities = F.substring(name, F.lit(1), F.length(name) - F.length(states))
    return F.concat(F.substring_index(cities, "-", 1), states)


def pair_metros(metros: DataFrame, names: DataFrame) -> DataFrame:
    """``metro`` with the ``metro_name`` it pairs with: the identical one, or else its short form.

    Both inputs hold distinct names. ``metro_name`` is NULL for a metro without a partner.
    """
    same = names.select(F.col("metro_name").alias("_same"))
    short = names.select(F.col("metro_name").alias("_short"))
    joined = metros.join(same, F.col("metro") == F.col("_same"), "left").join(
        short, short_metro_name(F.col("metro")) == F.col("_short"), "left"
    )
    return joined.select("metro", F.coalesce("_same", "_short").alias("metro_name"))


def unpaired_names(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """``source`` and ``name`` of every metro that found no partner in the other source."""
    zips = pairs.where(F.col("metro_name").isNull()).select(F.lit("zip values").alias("source"), F.col("metro").alias("name"))
    series = names.join(pairs, "metro_name", "left_anti").select(F.lit("metro series"), "metro_name")
    return zips.union(series)


def seller_pressure(medians: DataFrame, series: DataFrame, pairs: DataFrame, national: str, lag: int = 12) -> DataFrame:
    """Per paired metro and month in both sources: median value, its growth, sale-to-list ratio,
    price-cut share and its gap to the nation in percentage points.

    Growth looks back over all of a metro's own months, whether or not the series has them.
    """
    prior = F.lag("metro_median", lag).over(series_window("metro"))
    grown = medians.withColumn("metro_yoy", relative_change("metro_median", prior))
    market = series.select(F.col("metro").alias("metro_name"), "month", "sale_to_list_ratio", "price_cut_share")
    nation = series.where(F.col("metro") == national).select("month", F.col("price_cut_share").alias("_national"))
    joined = grown.join(pairs, "metro").join(market, ["metro_name", "month"]).join(nation, "month", "left")
    return joined.select(
        "metro", "metro_name", "month", "metro_median", "metro_yoy", "sale_to_list_ratio", "price_cut_share",
        ((F.col("price_cut_share") - F.col("_national")) * 100.0).alias("cut_gap_pp"),
    )
