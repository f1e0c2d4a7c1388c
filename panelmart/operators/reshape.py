"""Wide to long and back: the schema-driven unpivot and the panels built on it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.functions.columns import is_observed, pad_zip
from panelmart.functions.periods import ID_COLUMNS, METRO_ID_COLUMNS, classify_header, month_columns

ZIP_PANEL_COLUMNS = ("zip_code", "state", "metro", "county", "month", "value")
METRO_MEASURES = ("median_sale_price", "median_list_price", "price_cut_share")


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


_BIGINT_IDS = {"region_id", "size_rank"}


def typed_columns(names: Sequence[str], months: Sequence[tuple[str, dt.date]] = ()) -> list[str]:
    """SQL projections that declare types instead of trusting the file: ``region_id`` and
    ``size_rank`` as BIGINT, other identifiers as text, month cells as DOUBLE."""
    month_names = {n for n, _ in months}
    out = []
    for name in names:
        if name in month_names:
            kind = "DOUBLE"
        elif name in _BIGINT_IDS:
            kind = "BIGINT"
        else:
            kind = "STRING"
        out.append(f"CAST({quote(name)} AS {kind}) AS {quote(name)}")
    return out


CELLS = "_cells"


def pack_periods(
    wide: DataFrame, id_cols: Sequence[str], months: Sequence[tuple[str, dt.date]]
) -> DataFrame:
    """Identifiers plus one ``ARRAY<DOUBLE>`` column holding the month cells in header order.

    Packing keeps the row as wide in bytes but narrow in columns: deduplicating or shuffling a
    handful of columns generates small code, whereas grouping on hundreds of separate month
    columns makes the code generator emit very large methods for every plan that touches them.
    """
    cells = ", ".join(f"CAST({quote(name)} AS DOUBLE)" for name, _ in months)
    return wide.selectExpr(*typed_columns(id_cols), f"array({cells}) AS {CELLS}")


def unpack_periods(
    packed: DataFrame,
    id_cols: Sequence[str],
    months: Sequence[tuple[str, dt.date]],
    value_name: str = "value",
    keep_empty: bool = False,
) -> DataFrame:
    """One row per identifier tuple and month cell: ``ids..., month, value``.

    The month comes from a constant array of dates indexed by the cell's position, so no label
    is parsed per row. Empty cells (NULL or NaN) are dropped unless ``keep_empty``.
    """
    dates = ", ".join(f"DATE'{day.isoformat()}'" for _, day in months)
    ids = [quote(c) for c in id_cols]
    exploded = packed.selectExpr(*ids, f"posexplode({CELLS}) AS (_pos, {quote(value_name)})")
    long = exploded.selectExpr(
        *ids, f"element_at(array({dates}), _pos + 1) AS month", quote(value_name)
    )
    return long if keep_empty else long.where(is_observed(value_name))


def unpivot_periods(
    wide: DataFrame,
    id_cols: Sequence[str],
    value_name: str = "value",
    table: str = "table",
    months: Sequence[tuple[str, dt.date]] | None = None,
    keep_empty: bool = False,
    dedupe: bool = False,
) -> DataFrame:
    """One row per region and month column whose cell holds a number.

    Every non-identifier column must be a month end (checked on the header before any data
    is read). Empty cells, NULL or NaN, are dropped unless ``keep_empty``: a missing
    observation is an absent row. With ``dedupe``, exact copies of a source row (same
    identifiers and cells) count once; the copies are combined inside each map task before
    the shuffle, so even a region whose copies are a large share of the file does not load
    one reducer. Without it the plan is a projection and a ``Generate``, with no shuffle.
    """
    if months is None:
        months = month_columns(wide.columns, ID_COLUMNS, table)
    packed = pack_periods(wide, id_cols, months)
    if dedupe:
        packed = packed.dropDuplicates()
    return unpack_periods(packed, id_cols, months, value_name, keep_empty)


def zip_panel(wide: DataFrame, dedupe: bool = True) -> DataFrame:
    """Long zip panel: ``zip_code, state, metro, county, month, value``.

    Exact copies of a region row count once; the postal code is padded back to five digits
    (longer codes stay whole); text is kept as it is; low values are kept for the floor to judge.
    ``dedupe=False`` is for input already free of copies, such as a stream deduplicated upstream.
    """
    months = month_columns(wide.columns, ID_COLUMNS, "zip table")
    long = unpivot_periods(
        wide,
        ["region_id", "region_name", "state", "metro", "county_name"],
        "value",
        months=months,
        dedupe=dedupe,
    )
    return long.select(
        pad_zip("region_name").alias("zip_code"),
        "state",
        "metro",
        F.col("county_name").alias("county"),
        "month",
        "value",
    )


def zip_regions(wide: DataFrame) -> DataFrame:
    """Regions of the zip table without copies, their months still packed, placed by postal code.

    ``zip_code, state, metro, county`` and the cells. All regions of a postal code come to lie in
    one partition, so windows over its months need no further shuffle. Copies are combined inside
    each map task first, as in ``unpivot_periods``.
    """
    months = month_columns(wide.columns, ID_COLUMNS, "zip table")
    packed = pack_periods(wide, ["region_id", "region_name", "state", "metro", "county_name"], months)
    region = F.struct("region_id", "region_name", "state", "metro", F.col("county_name").alias("county"), CELLS)
    placed = packed.groupBy(pad_zip("region_name").alias("zip_code")).agg(F.collect_set(region).alias("_regions"))
    return placed.select("zip_code", F.inline("_regions")).select("zip_code", "state", "metro", "county", CELLS)


def metro_panel(wide: DataFrame, measure: str) -> DataFrame:
    """Long metro panel for one measure: ``measure, metro, region_type, state, month, value``.

    Zeros are kept (a list price of 0 is a value; ratios guard against it) and shares stay
    fractions. Only the identifiers of metro tables are accepted beside the months.
    """
    months = month_columns(wide.columns, METRO_ID_COLUMNS, measure)
    long = unpivot_periods(
        wide,
        ["region_id", "region_name", "region_type", "state_name"],
        "value",
        months=months,
        dedupe=True,
    )
    return long.select(
        F.lit(measure).alias("measure"),
        F.col("region_name").alias("metro"),
        "region_type",
        F.col("state_name").alias("state"),
        "month",
        "value",
    )


def metro_panels(sale: DataFrame, listing: DataFrame, cuts: DataFrame) -> DataFrame:
    """The three metro measures as one long table keyed by measure, metro and month."""
    frames = [
        metro_panel(sale, METRO_MEASURES[0]),
        metro_panel(listing, METRO_MEASURES[1]),
        metro_panel(cuts, METRO_MEASURES[2]),
    ]
    return reduce(DataFrame.unionByName, frames)


def period_unpivot(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All wide tables in one long table: ``table_name, region_id, region_name, month, value``."""
    frames = []
    for name, wide in tables.items():
        months = month_columns(wide.columns, ID_COLUMNS, name)
        long = unpivot_periods(wide, ["region_id", "region_name"], "value", months=months, dedupe=True)
        frames.append(
            long.select(F.lit(name).alias("table_name"), "region_id", "region_name", "month", "value")
        )
    return reduce(DataFrame.unionByName, frames)


HEADER_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("position", T.LongType(), False),
        T.StructField("role", T.StringType(), False),
        T.StructField("month", T.DateType(), True),
    ]
)


def header_audit(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Classify every header of each wide table as ``id``, ``month`` or ``invalid``.

    Only schemas are read; the result has one row per column, not per data row.
    """
    rows = []
    for name, wide in tables.items():
        for column, pos, role, day in classify_header(wide.columns, ID_COLUMNS):
            rows.append((name, column, pos, role, day))
    return spark.createDataFrame(rows, HEADER_AUDIT_SCHEMA)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per wide table: regions, month columns, cells, empty cells, their share, observations.

    Each deduplicated row counts its own empty cells with one array expression, and a single
    aggregate per table sums them with partial aggregation in every task.
    """
    frames = []
    for name, wide in tables.items():
        months = month_columns(wide.columns, ID_COLUMNS, name)
        n_months = len(months)
        packed = pack_periods(wide, ["region_id"], months).dropDuplicates()
        per_row = packed.selectExpr(
            "region_id", f"size(filter({CELLS}, x -> x IS NULL OR isnan(x))) AS empty_cells"
        )
        per_table = per_row.agg(
            F.count_distinct("region_id").alias("regions"),
            F.sum("empty_cells").alias("null_cells"),
        )
        frames.append(
            per_table.select(
                F.lit(name).alias("table_name"),
                F.col("regions").cast("bigint").alias("regions"),
                F.lit(n_months).cast("bigint").alias("month_columns"),
                (F.col("regions") * F.lit(n_months)).cast("bigint").alias("cells"),
                F.coalesce(F.col("null_cells"), F.lit(0)).cast("bigint").alias("null_cells"),
            )
        )
    out = reduce(DataFrame.unionByName, frames)
    return out.select(
        "table_name",
        "regions",
        "month_columns",
        "cells",
        "null_cells",
        F.try_divide(F.col("null_cells").cast("double"), F.col("cells").cast("double")).alias(
            "null_share"
        ),
        (F.col("cells") - F.col("null_cells")).alias("observations"),
    )


def benchmark_long(
    benchmark: DataFrame,
    columns: Iterable[str] = ("focus_median", "state_median", "national_median"),
) -> DataFrame:
    """The benchmark's median columns as ``month, geography, value`` rows for one-measure charts.

    NULL medians are dropped; a month repeated by the benchmark (one row per matching focus
    metro) carries identical medians, so it yields one row per geography.
    """
    cols = list(columns)
    long = benchmark.select("month", *cols).unpivot(["month"], cols, "geography", "value")
    return long.where(F.col("value").isNotNull()).dropDuplicates(["month", "geography"])
