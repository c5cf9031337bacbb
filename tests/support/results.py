"""Helpers to collect DataFrames as Python values and compare them with reference SQL."""

import io
from collections import Counter
from contextlib import redirect_stdout
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb


def _plain(value):
    if isinstance(value, Decimal):
        return f"{value:f}"
    return str(value) if isinstance(value, date) else value


def _to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_in_order(df, *columns):
    """Collect rows without sorting, converting decimals, dates and timestamps to strings.

    Single-column results are returned as scalars instead of tuples.
    """
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(map(_plain, row)) for row in _to_tuples(table)]
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def values(df, *columns):
    """Collect rows like ``collect_in_order``, but sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return collect_in_order(
        selected_df.coalesce(1).sortWithinPartitions(
            *range(1, len(selected_df.columns) + 1)
        )
    )


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_physical_operators(df):
    """Return physical operator names in post-order, excluding the plans of cached relations."""

    def walk_plan(node):
        children = node.children()
        for i in range(children.size()):
            yield from walk_plan(children.apply(i))
        yield node.nodeName().strip()

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        walk_plan(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


def run_sql(sql, folder):
    """Run SQL in DuckDB over the Parquet tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql, folder):
    return _to_tuples(run_sql(sql, folder))


def _to_row_multiset(table):
    def round_if_float(value):
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(tuple(map(round_if_float, row)) for row in _to_tuples(table))


def assert_matches_sql(df, sql, folder):
    """Assert that the DataFrame and the SQL result have the same columns and rows.

    Duplicates count, row order is ignored, and doubles are compared to nine significant digits.
    """
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    actual = _to_row_multiset(actual)
    expected = _to_row_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        unexpected or missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"
