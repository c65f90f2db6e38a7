"""Each query with a DuckDB statement of its expected result must return exactly those rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb
import pytest

from haulwise import jobs
from haulwise.plans.sql import ORACLES
from haulwise.schema import SCHEMAS

from conftest import data_dir


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_expected_rows(spark, name, folder):
    path = data_dir(folder)
    got = Counter(tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, path).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in _duck(path).sql(ORACLES[name]).fetchall())
    assert got == want, (list((got - want).elements())[:5], list((want - got).elements())[:5])
