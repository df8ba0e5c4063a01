"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from sparkclean.plans import jobs
from sparkclean.plans.sql import reference_sql
from sparkclean.streaming import jobs as stream_jobs

SQL = reference_sql()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(sf001, f)}'")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    df = job(spark, sf001)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    res = duck.sql(SQL[name])
    cols = res.columns
    assert sorted(cols) == sorted(df.columns)
    want = [tuple(_norm(r[cols.index(c)]) for c in df.columns) for r in res.fetchall()]
    assert _sorted(got) == _sorted(want)
