"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("zip_home_values", "metro_sale_prices", "metro_list_prices", "metro_price_cuts", "core_counties")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.date()
    if hasattr(v, "is_nan") and not isinstance(v, float):  # Decimal from DuckDB
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    return a == b


def diff_rows(spark_rows: list[tuple], oracle_rows: list[tuple], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they match."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in oracle_rows], key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} oracle {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != oracle {rb}")
            if len(problems) >= limit:
                break
    return problems
