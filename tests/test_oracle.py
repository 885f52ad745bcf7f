"""Every job with exact output equals its reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from conftest import tables_root
from helpers import as_multiset
from subtally import runs
from subtally.oracles import JOB_STATEMENTS, render

PARAMS = {"as_of": runs.RUN_DATE, "start": runs.USAGE_START, "end": runs.USAGE_END,
          "first": runs.HISTORY_FIRST, "last": runs.HISTORY_LAST}


def connect(folder: str):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def check(spark, folder, con, job):
    result = getattr(runs, job)(spark, folder)
    cursor = con.execute(render(JOB_STATEMENTS[job], PARAMS))
    assert result.columns == [c[0] for c in cursor.description]
    assert as_multiset(result.collect()) == as_multiset(cursor.fetchall())


@pytest.fixture(scope="module")
def duck(sf001):
    return connect(sf001)


@pytest.fixture(scope="module")
def odd_tables():
    """A small copy of the tables with extra nulls, repeated rows and repeated keys, when present."""
    folder = os.path.join(tables_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scales")
    return folder, connect(folder)


@pytest.mark.parametrize("job", sorted(JOB_STATEMENTS))
def test_job_matches_reference_sql(spark, sf001, duck, job):
    check(spark, sf001, duck, job)


@pytest.mark.parametrize("job", sorted(JOB_STATEMENTS))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_tables, job):
    check(spark, odd_tables[0], odd_tables[1], job)
