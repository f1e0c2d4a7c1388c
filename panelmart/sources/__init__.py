"""Inputs and outputs: wide tables, stored Parquet tables and CSV extracts."""
from panelmart.sources.tables import (
    materialize,
    output_root,
    publish_table,
    run_dir,
)
from panelmart.sources.wide import (
    COUNTY_TABLE,
    CUTS_TABLE,
    LIST_TABLE,
    SALE_TABLE,
    WIDE_TABLES,
    ZIP_TABLE,
    dedupe_regions,
    read_periods,
    read_table,
    read_wide_csv,
    table_path,
    wide_csv_schema,
)

__all__ = [
    "COUNTY_TABLE",
    "CUTS_TABLE",
    "LIST_TABLE",
    "SALE_TABLE",
    "WIDE_TABLES",
    "ZIP_TABLE",
    "dedupe_regions",
    "materialize",
    "output_root",
    "publish_table",
    "read_periods",
    "read_table",
    "read_wide_csv",
    "run_dir",
    "table_path",
    "wide_csv_schema",
]
