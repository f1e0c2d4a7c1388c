"""SQL stating the expected result of each job whose result is exactly defined, written for DuckDB over the raw
tables registered as views under their own names. Tests run each statement and compare it
with the Spark job. One file per job lives in ``sql/``, named after the job."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text."""
    folder = resources.files("panelmart.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out


def bound_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL giving exact values that an approximate job must stay within 1% of.

    These are not exact answers for the job, so they are kept apart from ``oracle_queries``.
    """
    folder = resources.files("panelmart.plans").joinpath("sql_bounds")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
