"""Tests that each query with a SQL equivalent returns the same results as that SQL in DuckDB."""

import pytest

from offerlake.plans import catalog, plain_sql
from tests.support import assert_same_rows, run_duckdb, collect_tuples


@pytest.mark.parametrize("name", plain_sql.list_sql_queries())
def test_query_matches_sql_equivalent(spark, data_dir, name):
    columns, expected = run_duckdb(data_dir, plain_sql.statement(name))
    result_df = catalog.queries()[name](spark, data_dir)
    assert expected, "the tables should give this query something to return"
    assert result_df.columns == columns
    assert_same_rows(collect_tuples(result_df), expected)
