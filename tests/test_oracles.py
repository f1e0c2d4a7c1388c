"""Every exactly-defined job against DuckDB SQL stating its expected result."""

from __future__ import annotations

import pytest

from compare import diff_rows, duckdb_rows
from panelmart.plans import jobs
from panelmart.plans.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_expected_sql(spark, sf01, scratch, name):
    job = getattr(jobs, name)
    kwargs = {}
    if "out_dir" in job.__code__.co_varnames:
        kwargs["out_dir"] = f"{scratch}/oracle/{name}"
    df = job(spark, sf01, **kwargs)
    cols, expected = duckdb_rows(sf01, ORACLES[name])
    assert list(df.columns) == cols
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)
