"""Reading wide monthly tables: Parquet or raw CSV downloads, whole or only chosen months."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

from panelmart.functions.periods import (
    ID_COLUMNS,
    HeaderError,
    month_column_name,
    normalize_raw_header,
)
from panelmart.sources.tables import file_status

ZIP_TABLE = "zip_home_values"
SALE_TABLE = "metro_sale_prices"
LIST_TABLE = "metro_list_prices"
CUTS_TABLE = "metro_price_cuts"
COUNTY_TABLE = "core_counties"
WIDE_TABLES = (ZIP_TABLE, SALE_TABLE, LIST_TABLE, CUTS_TABLE)

_LONG_IDS = {"region_id", "size_rank"}


def table_path(source_dir: str, name: str) -> str:
    """Location of a named input table inside a source directory."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A named table of the source directory; columns are pruned lazily by the caller.

    Where there is no ``<name>.parquet`` but a ``<name>.csv``, the raw download is read instead.
    """
    raw = f"{source_dir.rstrip('/')}/{name}.csv"
    if file_status(spark, table_path(source_dir, name)) is None and file_status(spark, raw) is not None:
        return read_wide_csv(spark, raw) if name in WIDE_TABLES else _csv_reader(spark).csv(raw)
    return spark.read.parquet(table_path(source_dir, name))


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """Quotes inside fields are doubled, and a quoted field may hold line breaks and outer spaces."""
    return spark.read.options(
        header="true", escape='"', multiLine="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    )


def wide_csv_schema(header: Sequence[str]) -> T.StructType:
    """Declared types for a wide CSV: identifiers as text (ids as BIGINT), months as DOUBLE.

    Types are never inferred: inference strips the zeros of postal codes and types an
    all-empty month column as text.
    """
    fields = []
    for raw in header:
        name = normalize_raw_header(raw)
        if name in _LONG_IDS:
            fields.append(T.StructField(name, T.LongType(), True))
        elif name in ID_COLUMNS:
            fields.append(T.StructField(name, T.StringType(), True))
        else:
            fields.append(T.StructField(name, T.DoubleType(), True))
    return T.StructType(fields)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a wide CSV download with a declared schema built from its header.

    Metro names hold commas, so fields are quoted; quotes are escaped by doubling. Raw
    headers (``RegionName``, ``2000-01-31``) are renamed to the library's names. Only the
    header line is read on the Spark driver.
    """
    header = _csv_reader(spark).csv(path).columns
    if not header:
        raise HeaderError(f"{path}: empty header")
    schema = wide_csv_schema(header)
    return _csv_reader(spark).schema(schema).option("mode", "FAILFAST").csv(path)


def dedupe_regions(wide: DataFrame) -> DataFrame:
    """Count exact copies of a region row once.

    The whole row is the key, so only true copies collapse. The aggregate combines copies
    inside each map task before the shuffle, so even a region whose copies make up a large
    share of the file sends one row per task, not all of them, to a single reducer.
    """
    return wide.dropDuplicates()


def read_periods(
    wide: DataFrame,
    months: Iterable[str | dt.date],
    keep: Sequence[str] = ("region_id",),
) -> DataFrame:
    """Only ``keep`` and the requested month columns, so the scan reads nothing else.

    A requested month with no column fails the job rather than reading as empty.
    """
    names = [month_column_name(m) for m in months]
    missing = [n for n in names if n not in wide.columns]
    if missing:
        raise HeaderError(f"requested months have no column: {missing}")
    return wide.select(*keep, *names)
