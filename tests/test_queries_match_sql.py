"""Tests that each query with a SQL equivalent returns the same rows as its SQL statement."""

import pytest

from strayhit.queries import ingest, live, traffic
from strayhit.queries.sql import load_statement, list_statement_names
from tests.support.compare import assert_same_rows, run_sql

QUERIES = {**vars(ingest), **vars(traffic), **vars(live)}


@pytest.mark.parametrize("name", list_statement_names())
@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir", "empty_dir"])
def test_query_matches_sql_statement(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(load_statement(name), data_dir)
    assert bool(expected) == (data != "empty_dir")
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
