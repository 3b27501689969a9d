"""Check that each query with reference SQL matches its results and uses no Cartesian product or Python UDF."""

import inspect

import pytest

from tenura.queries.catalog import QUERIES
from tests.comparison import assert_matches_sql, physical_plan
from tests.concurrency import run_cases_concurrently

REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def assert_query_matches_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, REFERENCE_SQL[name], data_dir)
    plan = physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["tables"]))
        for params in selected_params
    ]
    return run_cases_concurrently(
        lambda case: assert_query_matches_sql(spark, *case), cases
    )


@pytest.mark.parametrize("tables", ["dirty_dir", "empty_dir", "sample_dir"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, request, name, tables):
    comparisons[name, request.getfixturevalue(tables)].result()
