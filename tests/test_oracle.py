"""Every job that has SQL beside it returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from lotline.queries import cleaning, enrichment, etl, loads, market, profiling, reports, streams, uploads
from lotline.queries.sql import load_sql
from tests.compare import assert_same_rows

MODULES = (cleaning, enrichment, etl, loads, market, profiling, reports, streams, uploads)
JOBS = {
    name: fn
    for m in MODULES
    for name, fn in vars(m).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__
}
SQL = load_sql()
# Document ids are stable hashes whose form is open; rows are compared without them.
DROP = {"valid_documents_load": ("_id",), "invalid_documents_load": ("_id",)}
CHECKED = sorted(name for name in SQL if name in JOBS)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql_small(spark, small_dir, name):
    assert_same_rows(JOBS[name](spark, small_dir), small_dir, SQL[name], DROP.get(name, ()))


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql_odd(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), odd_dir, SQL[name], DROP.get(name, ()))
