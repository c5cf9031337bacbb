"""Compare each query with its reference SQL on realistic, edge-case and empty tables."""

import inspect

import pytest

from paytally.queries.catalog import QUERIES
from tests.support.results import assert_matches_sql, get_physical_plan

# These queries have no reference SQL. They are tested against brute-force results or held-out data.
QUERIES_TESTED_SEPARATELY = {
    "account_components",
    "account_rank",
    "account_segments",
    "account_summary_rollup",
    "daily_volume_forecast",
    "decline_risk_model",
    "dollar_quantiles",
    "mart_daily_approx",
    "trace_test_account_money",
}


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_TESTED_SEPARATELY))
def test_query_matches_reference_sql(spark, request, name, tables):
    query = QUERIES[name]
    folder = request.getfixturevalue(tables)
    result_df = query(spark, folder)
    plan = get_physical_plan(result_df)
    assert not any(
        slow_operator in plan
        for slow_operator in ("Cartesian", "NestedLoop", "EvalPython")
    )
    assert_matches_sql(
        result_df, getattr(inspect.getmodule(query), f"{name.upper()}_SQL"), folder
    )


@pytest.mark.parametrize("name", sorted(QUERIES_TESTED_SEPARATELY))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_tables, name
):
    assert QUERIES[name](spark, empty_tables).collect() == []
