"""Every job that ships reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from remitscope import jobs
from remitscope.reference_sql import reference_sql
from tests.frames import assert_same_rows

SQL = reference_sql()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(f"{tables_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, tables_root):
    folder = f"{tables_root}/{request.param}"
    c = duck(folder)
    yield folder, c
    c.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    expected = con.execute(SQL[name]).df()
    actual = getattr(jobs, name)(spark, folder).toPandas()
    assert_same_rows(actual, expected)
