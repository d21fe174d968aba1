"""Tests that compare named queries with their brute-force reference SQL."""

import pytest

from tests.support import assert_same_rows, parametrize_queries, run_sql
from venuerec.plans import discover_queries, sql

STATEMENTS = sql.get_all_query_sql()


def test_every_sql_statement_has_matching_query():
    assert set(STATEMENTS) <= set(discover_queries())


@parametrize_queries(STATEMENTS)
@pytest.mark.parametrize("data_dir", ["given", "odd", "empty"], indirect=True)
def test_query_matches_reference_sql(name, data_dir, result):
    expected_columns, expected_rows = run_sql(data_dir, STATEMENTS[name])
    assert result.columns == expected_columns
    assert_same_rows(result.rows, expected_rows)


@parametrize_queries(name for name in discover_queries() if name not in STATEMENTS)
@pytest.mark.parametrize("data_dir", ["empty"], indirect=True)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    name, data_dir, result
):
    assert result.rows == []


@pytest.mark.parametrize("name", STATEMENTS)
def test_reference_sql_returns_rows_for_edge_case_tables(name, data_dirs):
    assert run_sql(data_dirs["odd"], STATEMENTS[name])[1]
