"""Header rules for wide monthly tables.

A wide table carries a few identifier columns and one column per month end named
``m_YYYY_MM_DD``. Each monthly release adds a column, so the month list is read from the
schema, never hard-coded. Only column names are handled here, on the Spark driver; no data is.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

# Identifier columns of the wide tables, in the order the files carry them.
ID_COLUMNS: tuple[str, ...] = (
    "region_id",
    "size_rank",
    "region_name",
    "region_type",
    "state_name",
    "state",
    "city",
    "metro",
    "county_name",
)

# The metro tables have no columns for smaller areas; one that turns up there is an unknown header.
METRO_ID_COLUMNS: tuple[str, ...] = ID_COLUMNS[:5]

# Raw download headers and the names used inside the library.
RAW_ID_NAMES: dict[str, str] = {
    "RegionID": "region_id",
    "SizeRank": "size_rank",
    "RegionName": "region_name",
    "RegionType": "region_type",
    "StateName": "state_name",
    "State": "state",
    "City": "city",
    "Metro": "metro",
    "CountyName": "county_name",
}

_MONTH_HEADER = re.compile(r"m_([0-9]{4})_([0-9]{2})_([0-9]{2})")
_ISO_HEADER = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")


class HeaderError(ValueError):
    """A wide table whose header cannot be unpivoted safely."""


def parse_month_header(name: str) -> dt.date | None:
    """The date named by ``m_YYYY_MM_DD``, or None if the header is not a real day."""
    m = _MONTH_HEADER.fullmatch(name)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def month_column_name(day: dt.date | str) -> str:
    """``2010-06-30`` -> ``m_2010_06_30``."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return f"m_{day.year:04d}_{day.month:02d}_{day.day:02d}"


def normalize_raw_header(name: str) -> str:
    """Map a raw download header (``RegionName``, ``2000-01-31``) to the library's name."""
    if name in RAW_ID_NAMES:
        return RAW_ID_NAMES[name]
    m = _ISO_HEADER.fullmatch(name)
    if m:
        return f"m_{m.group(1)}_{m.group(2)}_{m.group(3)}"
    return name


def classify_header(
    columns: Sequence[str], id_columns: Iterable[str] = ID_COLUMNS
) -> list[tuple[str, int, str, dt.date | None]]:
    """``(column_name, position, role, month)`` for every header.

    role is ``id`` for a known identifier, ``month`` for ``m_YYYY_MM_DD`` naming a real day and
    ``invalid`` otherwise. Names are compared exactly.
    """
    ids = set(id_columns)
    out = []
    for pos, name in enumerate(columns):
        if name in ids:
            out.append((name, pos, "id", None))
            continue
        day = parse_month_header(name)
        out.append((name, pos, "month" if day else "invalid", day))
    return out


def month_columns(
    columns: Sequence[str], id_columns: Iterable[str] = ID_COLUMNS, table: str = "table"
) -> list[tuple[str, dt.date]]:
    """The month columns of a wide table, in header order; rejects an unsafe header.

    Every non-identifier column must be a month: an unknown column would otherwise be taken
    for a month and only fail later, row by row.
    """
    classified = classify_header(columns, id_columns)
    bad = [name for name, _, role, _ in classified if role == "invalid"]
    if bad:
        raise HeaderError(f"{table}: headers that are neither identifiers nor month ends: {bad}")
    months = [(name, day) for name, _, role, day in classified if role == "month"]
    if not months:
        raise HeaderError(f"{table}: no month columns; the layout has changed")
    return months
