"""Tests that catalog queries match their reference SQL on standard and edge-case datasets."""

import re

import pytest

from shoplake.catalog import get_all_queries, load_equivalent_sql
from tests.support import assert_same_rows, data_dir, get_physical_plan, run_duckdb_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_equivalent_sql(query)
]


def assert_query_matches_sql(spark, name, input_dir):
    result_df = QUERIES[name](spark, input_dir)
    assert_same_rows(
        result_df.toArrow(),
        run_duckdb_sql(input_dir, load_equivalent_sql(QUERIES[name])),
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
        get_physical_plan(result_df),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name):
    assert_query_matches_sql(spark, name, data_dir("sf0.01"))


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_when_hot_keys_are_split(spark, hostile_dir, name):
    assert_query_matches_sql(spark, name, hostile_dir)
