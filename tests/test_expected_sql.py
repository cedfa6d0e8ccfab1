"""Every job with expected-result SQL returns the same multiset of rows as DuckDB running it,
over the small tables and over the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_views
from conftest import TABLES
from legajo.jobs import JOBS
from legajo.oracle import available, expected_sql

WITH_SQL = [name for name in available() if name in JOBS]


def test_expected_sql_covers_most_jobs():
    assert len(WITH_SQL) >= 45


@pytest.mark.parametrize("name", WITH_SQL)
def test_small_tables(spark, small_dir, name):
    assert_same_rows(JOBS[name](spark, small_dir), duck_views(small_dir, TABLES), expected_sql(name))


@pytest.mark.parametrize("name", WITH_SQL)
def test_odd_rows(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), duck_views(odd_dir, TABLES), expected_sql(name))
