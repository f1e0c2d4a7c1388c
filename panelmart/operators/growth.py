"""Per-series windows: prior value, growth, trailing mean, index and step change.

A series is one key's rows ordered by month. Series are short (one row per month), so a
window partitioned by the key never holds more than a few hundred rows, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelmart.config import DEFAULT_CONFIG, PanelConfig
from panelmart.functions.columns import relative_change, safe_ratio

GROWTH_MART_COLUMNS = (
    "zip_code",
    "state",
    "metro",
    "county",
    "is_focus_state",
    "is_focus_metro",
    "month",
    "value",
    "prior_value",
    "yoy_growth",
    "rolling_mean",
    "index_vs_start",
)


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def series_window(key: str | Sequence[str], order: str | Sequence[str] = "month") -> WindowSpec:
    return Window.partitionBy(*_keys(key)).orderBy(*_keys(order))


def month_index(month: str | Column = "month") -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    m = F.col(month) if isinstance(month, str) else month
    return F.year(m) * 12 + F.month(m)


def prior_value(
    key: str | Sequence[str],
    value: str = "value",
    periods: int = 12,
    mode: str = "rows",
) -> Column:
    """The value ``periods`` steps earlier in the key's series.

    ``rows`` counts rows, so after a gap it reaches further back than the calendar;
    ``calendar`` takes exactly the month ``periods`` months earlier, NULL when that row is absent.
    """
    if mode == "rows":
        return F.lag(value, periods).over(series_window(key))
    if mode == "calendar":
        w = Window.partitionBy(*_keys(key)).orderBy(month_index()).rangeBetween(-periods, -periods)
        return F.max(value).over(w)
    raise ValueError(f"unknown mode {mode!r}; use 'rows' or 'calendar'")


def period_growth(
    df: DataFrame,
    key: str | Sequence[str],
    value: str = "value",
    periods: int = 12,
    mode: str = "rows",
    prior_name: str = "prior_value",
    growth_name: str = "yoy_growth",
) -> DataFrame:
    """Adds the prior value and ``(value - prior) / prior``; NULL without a prior or on a zero."""
    out = df.withColumn(prior_name, prior_value(key, value, periods, mode))
    return out.withColumn(growth_name, relative_change(value, prior_name))


def rolling_mean(key: str | Sequence[str], value: str = "value", size: int = 12, order: str | Sequence[str] = "month") -> Column:
    """Mean over the current row and up to ``size - 1`` preceding rows; early rows average what exists."""
    return F.avg(value).over(series_window(key, order).rowsBetween(-(size - 1), 0))


def index_to_start(key: str | Sequence[str], value: str = "value", base: float = 1.0, order: str | Sequence[str] = "month") -> Column:
    """Value over the series' first value, times ``base``."""
    first = F.first(value).over(
        series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ratio = safe_ratio(value, first)
    return ratio if base == 1.0 else ratio * F.lit(float(base))


def growth_mart(staged: DataFrame, cfg: PanelConfig = DEFAULT_CONFIG, key: str | Sequence[str] = "zip_code") -> DataFrame:
    """Per zip and month: value ``lag`` rows earlier, growth, trailing mean and index to start.

    All four windows share one partitioning and ordering, so the plan has one shuffle, one
    sort and one Window node. ``key`` may name columns that follow from the zip beside it, so that
    rows already placed by them need not move again. Where regions share a zip and a month, their other
    columns decide the order, so the result does not depend on how rows arrive.
    """
    order = ("month", "state", "metro", "county", "value")
    prior = F.lag("value", cfg.lag).over(series_window(key, order))
    out = staged.select(
        *[c for c in GROWTH_MART_COLUMNS[:8]],
        prior.alias("prior_value"),
        rolling_mean(key, "value", cfg.rolling_rows, order).alias("rolling_mean"),
        index_to_start(key, "value", order=order).alias("index_vs_start"),
    )
    return out.select(
        *GROWTH_MART_COLUMNS[:9],
        relative_change("value", "prior_value").alias("yoy_growth"),
        "rolling_mean",
        "index_vs_start",
    )


def yoy_growth_calendar(staged: DataFrame, periods: int = 12) -> DataFrame:
    """Growth against exactly the same calendar month a year earlier; a gap never reaches further."""
    out = period_growth(staged, "zip_code", "value", periods, mode="calendar")
    return out.select("zip_code", "month", "value", "prior_value", "yoy_growth")


def step_change(
    df: DataFrame, key: str | Sequence[str] = "zip_code", value: str = "value"
) -> DataFrame:
    """Adds ``prev_value`` (the previous row's value, whatever the gap) and
    ``mom_change = |value / prev_value - 1|``, in exactly that form; NULL on a missing or zero base.

    The form matters at a threshold: 50,000 to 80,000 gives 0.6000000000000001.
    """
    prev = F.lag(value, 1).over(series_window(key))
    out = df.withColumn("prev_value", prev)
    return out.withColumn("mom_change", F.abs(safe_ratio(value, "prev_value") - F.lit(1.0)))
