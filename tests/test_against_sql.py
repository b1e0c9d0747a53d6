"""Each query with a SQL statement of what it returns, checked against DuckDB.

The ``<query>.sql`` files beside the library code state, in plain SQL over the
book tables, what the query of that name returns (settings: first cash-basis
year 3).  Both run over the sf0.01 tables and must give the same rows.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

import cashbasis
from cashbasis.plans import jobs
from cashbasis.sources.books import TABLES

SQL_FILES = sorted(Path(cashbasis.__file__).resolve().parent.rglob("*.sql"))


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", value.normalize() + 0)
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return ("n", Decimal(value).normalize() + 0)
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    return (type(value).__name__, value)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_sql(spark, duck, sf_dir, sql_file):
    job = getattr(jobs, sql_file.stem)
    df = job(spark, sf_dir)
    got = df.collect()
    cur = duck.execute(sql_file.read_text())
    names = [c[0] for c in cur.description]
    want = cur.fetchall()
    assert names == df.columns
    assert _rows(got) == _rows(want)
