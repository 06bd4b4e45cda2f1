"""Check that each query with a reference SQL statement matches DuckDB's result for that statement."""

from __future__ import annotations

import inspect

import pytest

from linkloom.queries.catalog import all_queries
from tests.support import assert_rows_equal, collect_rows

SQL_QUERY_CASES = [
    pytest.param(query, statement, id=name)
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]
CORE_QUERIES = (
    "build_adjacency",
    "co_cited_pages",
    "dangling_mass",
    "init_ranks",
    "pagerank",
    "pagerank_step",
    "rank_contributions",
    "rank_deltas",
    "top_pages",
)


@pytest.mark.parametrize(("query", "statement"), SQL_QUERY_CASES)
def test_query_matches_sql(spark, tables, query, statement):
    result_df = query(spark, str(tables))
    expected = tables.sql(statement)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_rows(expected))


@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in SQL_QUERY_CASES if case.id in CORE_QUERIES],
)
def test_core_query_matches_sql_with_large_scale_plans(
    spark, tables, large_scale_plans, query, statement
):
    test_query_matches_sql(spark, tables, query, statement)
