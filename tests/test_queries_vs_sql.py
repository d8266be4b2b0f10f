"""Every query with an exact SQL statement returns the same rows as DuckDB on the
same tables, on the small sample and on the sample with odd rows."""

import pytest

from saldo import queries, sqlcheck
from tests.compare import assert_same_rows

NAMES = [n for n in sqlcheck.available() if hasattr(queries, n)]


@pytest.mark.parametrize("name", NAMES)
def test_small_sample(spark, small_dir, name):
    df = getattr(queries, name)(spark, small_dir)
    assert_same_rows(df, small_dir, sqlcheck.duckdb_sql(name), name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    df = getattr(queries, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, sqlcheck.duckdb_sql(name), name)
