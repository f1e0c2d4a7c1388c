"""Scalar column expressions. Every one is a JVM built-in, so it stays inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_zip(c: str | Column, width: int = 5) -> Column:
    """Restore leading zeros lost when a postal code was stored as a number.

    ``lpad`` alone truncates longer input, so codes already ``width`` or longer are kept whole.
    """
    text = _col(c).cast("string")
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def is_observed(c: str | Column) -> Column:
    """True for a real number: neither NULL nor NaN. A NaN cell is an empty cell."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v)


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b``, NULL when either side is NULL or ``b`` is zero (never an error)."""
    return F.try_divide(_col(a), _col(b))


def relative_change(current: str | Column, previous: str | Column) -> Column:
    """``(current - previous) / previous`` as a fraction; NULL on a missing or zero base."""
    cur, prev = _col(current), _col(previous)
    return F.try_divide(cur - prev, prev)


def prefix_match(c: str | Column, prefix: str) -> Column:
    """Case-sensitive prefix test without trimming; NULL input gives NULL."""
    return _col(c).startswith(prefix)


def strip_literal(c: str | Column, text: str) -> Column:
    """Remove every occurrence of a literal substring (no pattern semantics)."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def never_null_isin(c: str | Column, values: Iterable) -> Column:
    """Set membership that is false, not NULL, for a NULL input."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))
