"""Each job with a DuckDB statement of its result is compared with it.

The statements live beside the jobs (ordermart.plans.oracles) and read the
raw tables directly, so they check cleaning, validation, the warehouse and
the reports end to end.  Run on the smallest scale and on the folder of odd
rows (nulls, copies, repeated keys).
"""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pytest

from ordermart.plans import jobs
from ordermart.plans.oracles import ORACLE_SQL


def _job(name: str):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/raw_*.parquet"):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_statement(spark, folder, duck, name):
    expected = _rows(duck.sql(ORACLE_SQL[name]).fetchall())
    got = _rows(tuple(r) for r in _job(name)(spark, folder).collect())
    assert len(got) == len(expected)
    assert got == expected
