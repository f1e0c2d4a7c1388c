"""Column expressions and header rules used by the jobs; all are Spark built-ins."""

from panelmart.functions.columns import (
    is_observed,
    never_null_isin,
    pad_zip,
    prefix_match,
    relative_change,
    safe_ratio,
    strip_literal,
)
from panelmart.functions.periods import (
    ID_COLUMNS,
    HeaderError,
    classify_header,
    month_column_name,
    month_columns,
    parse_month_header,
)

__all__ = [
    "ID_COLUMNS",
    "HeaderError",
    "classify_header",
    "is_observed",
    "month_column_name",
    "month_columns",
    "never_null_isin",
    "pad_zip",
    "parse_month_header",
    "prefix_match",
    "relative_change",
    "safe_ratio",
    "strip_literal",
]
