"""Small hand-checked tables. All names and numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelmart.config import PanelConfig

MONTHS = ["m_2020_01_31", "m_2020_02_29", "m_2020_03_31", "m_2020_04_30", "m_2020_05_31"]

WIDE_CSV = """RegionID,SizeRank,RegionName,RegionType,StateName,State,City,Metro,CountyName,2020-01-31,2020-02-29,2020-03-31,2020-04-30,2020-05-31
1,0,30001,zip,AA,AA,One,"Alpha-Beta, AA",North County,100000,110000,121000,108900,
2,1,30002,zip,AA,AA,Two,"Alpha-Beta, AA",South County,200000,,330000,330000,
3,2,31003,zip,AA,AA,Three,,West County,10000,50000,80000,80000,
4,3,501,zip,BB,BB,Four,"Alpine, BB",North County,,300000,300000,400000,
"""

CFG = PanelConfig(
    focus_state="AA",
    focus_prefix="Alpha",
    focus_metro_name="Alpha, AA",
    national_name="Nation",
    lag=2,
    rolling_rows=2,
    top_n=10,
    spot_months=("2020-01-31", "2020-02-29", "2020-03-31", "2020-04-30"),
    base_month="2020-01-31",
    area_state="AA",
    area_county="North County",
)

ZIP_IDS = [
    T.StructField("region_id", T.LongType()),
    T.StructField("size_rank", T.LongType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("region_type", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("metro", T.StringType()),
    T.StructField("county_name", T.StringType()),
]


def wide_schema(ids: list[T.StructField], months: list[str]) -> T.StructType:
    return T.StructType(ids + [T.StructField(m, T.DoubleType()) for m in months])


def zip_wide(spark: SparkSession, with_copies: bool = True) -> DataFrame:
    """The four-zip table, plus an exact copy of one row and a NaN cell when asked."""
    rows = [
        (1, 0, "30001", "zip", "AA", "AA", "One", "Alpha-Beta, AA", "North County", 100000.0, 110000.0, 121000.0, 108900.0, None),
        (2, 1, "30002", "zip", "AA", "AA", "Two", "Alpha-Beta, AA", "South County", 200000.0, None, 330000.0, 330000.0, None),
        (3, 2, "31003", "zip", "AA", "AA", "Three", None, "West County", 10000.0, 50000.0, 80000.0, 80000.0, None),
        (4, 3, "501", "zip", "BB", "BB", "Four", "Alpine, BB", "North County", None, 300000.0, 300000.0, 400000.0, None),
    ]
    if with_copies:
        rows.append(rows[0])
        rows[3] = rows[3][:13] + (float("nan"),)
    return spark.createDataFrame(rows, wide_schema(ZIP_IDS, MONTHS))


METRO_IDS = [
    T.StructField("region_id", T.LongType()),
    T.StructField("size_rank", T.LongType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("region_type", T.StringType()),
    T.StructField("state_name", T.StringType()),
]


def metro_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Staggered series: sale starts a month after list and cuts, cuts end a month early."""
    sale = spark.createDataFrame(
        [
            (1, 1, "Alpha, AA", "msa", "AA", None, 210000.0, 190000.0),
            (9, 0, "Nation", "country", None, None, None, None),
            (2, 2, "Other, BB", "msa", "BB", None, 100000.0, None),
        ],
        wide_schema(METRO_IDS, MONTHS[:3]),
    )
    listing = spark.createDataFrame(
        [
            (1, 1, "Alpha, AA", "msa", "AA", 200000.0, 200000.0, 0.0),
            (9, 0, "Nation", "country", None, None, None, None),
            (2, 2, "Other, BB", "msa", "BB", None, 100000.0, None),
        ],
        wide_schema(METRO_IDS, MONTHS[:3]),
    )
    cuts = spark.createDataFrame(
        [
            (1, 1, "Alpha, AA", "msa", "AA", 0.20, 0.25, None),
            (9, 0, "Nation", "country", None, None, 0.21, None),
            (2, 2, "Other, BB", "msa", "BB", None, 0.10, None),
        ],
        wide_schema(METRO_IDS, MONTHS[:3]),
    )
    return {"median_sale_price": sale, "median_list_price": listing, "price_cut_share": cuts}


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
