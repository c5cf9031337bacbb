"""Compare sketch estimates and quantiles with exact results."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median_low

import pytest
from pyspark.sql.functions import length

from paytally.operators import sketches
from paytally.operators.quantiles import decimal_quantiles, exact_median
from paytally.queries.accounts import account_summary_rollup
from paytally.queries.dollars import COMPLETED_SQL, DOLLAR_ROWS_SQL
from paytally.queries.mart import MART_DAILY_SQL, mart_daily_approx
from paytally.queries.payments import dollar_quantiles
from tests.support.results import collect_sql_rows, values

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
RANK_ERROR = 0.002


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def approx_account_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def assert_valid_quantiles(row, group):
    assert row.row_count == len(group)
    for name, quantile in QUANTILES.items():
        assert row[name] in group
        assert sum(value < row[name] for value in group) <= (
            quantile + RANK_ERROR
        ) * len(group)
        assert sum(value <= row[name] for value in group) >= (
            quantile - RANK_ERROR
        ) * len(group)


def test_approx_mart_has_exact_totals_and_account_counts_within_tolerance(
    spark, tables
):
    estimated = sorted(row[:4] for row in mart_daily_approx(spark, tables).collect())
    assert estimated == [
        (day, total, count, approx_account_count(account_count))
        for day, _, total, count, _, account_count in sorted(
            collect_sql_rows(MART_DAILY_SQL, tables)
        )
    ]


def test_summary_rollup_approximates_exact_counts_for_every_period(spark, tables):
    exact_sql = f"""
        SELECT period, min(coalesce(start, day)), count(*), count(DISTINCT account_number_to)
        FROM (
            SELECT *, date_trunc(nullif(period, 'all'), day)::DATE AS start
            FROM (
                SELECT *, unnest(['day', 'week', 'month', 'all']) AS period FROM ({COMPLETED_SQL})
            )
        )
        WHERE day IS NOT NULL AND account_number_to IS NOT NULL GROUP BY period, start
    """
    expected = [
        (*row[:3], approx_account_count(row[3]))
        for row in sorted(collect_sql_rows(exact_sql, tables))
    ]
    assert (
        sorted(map(tuple, account_summary_rollup(spark, tables).collect())) == expected
    )


def test_sketch_has_bounded_size_and_deduplicates_accounts_across_days(spark):
    transactions = spark.range(400_000).selectExpr(
        "'done' AS status",
        "1 AS account_number_from",
        "id % 300000 AS account_number_to",
        "TIMESTAMP_NTZ '2022-10-01' + make_dt_interval(int(id >= 200000)) AS transaction_dt",
    )
    summaries = sketches.build_receiver_summaries(transactions)
    assert max(values(summaries, length("receivers"))) < 17_000
    overall = sketches.estimate_receivers_by_period(summaries).filter(
        "period_type = 'all'"
    )
    assert values(overall, "row_count", "est_accounts") == [
        (400_000, approx_account_count(300_000))
    ]


def test_finds_frequent_receiver_at_one_percent_threshold(spark):
    receiver_expr = (
        "CASE WHEN id % 100 = 0 THEN -7 WHEN id >= 99001 THEN -8 ELSE id END"
    )
    transactions = spark.range(100_000).selectExpr(
        "'done' AS status",
        "1 AS account_number_from",
        f"{receiver_expr} AS account_number_to",
    )
    assert values(sketches.find_frequent_receivers(transactions)) == [
        (-7, 1_000, 100_000)
    ]


def test_dollar_quantiles_are_input_values_within_rank_error(spark, tables):
    groups = defaultdict(list)
    amounts_sql = f"""
        SELECT date_trunc('month', day)::DATE, currency_code, amount_dollars
        FROM ({DOLLAR_ROWS_SQL}) WHERE amount_dollars IS NOT NULL
    """
    for month, currency, amount_dollars in collect_sql_rows(amounts_sql, tables):
        groups[month, currency].append(amount_dollars)
    for row in dollar_quantiles(spark, tables).collect():
        assert_valid_quantiles(row, groups.pop((row.month_start, row.currency_code)))
    assert not groups


def test_quantiles_distinguish_decimals_beyond_double_precision(make):
    rng, step = random.Random(3), Decimal("1e-8")
    groups = {
        "small": [rng.randrange(-(10**12), 10**12) * step for _ in range(20_000)],
        "dense": [10**17 + rng.randrange(1_000) * step for _ in range(3_000)],
        "spread": [rng.randrange(-(10**26) + 1, 10**26) * step for _ in range(3_000)],
    }
    rows = [(name, value) for name, group in groups.items() for value in [*group, None]]
    df = make.rows("name string, value decimal(26,8)", *rows)
    for row in decimal_quantiles(df, ["name"], "value", QUANTILES).collect():
        assert_valid_quantiles(row, groups.pop(row.name))
    assert not groups


def test_exact_median_returns_lower_middle_value(make):
    rng = random.Random(4)
    groups = [
        [rng.randrange(upper_bound) for _ in range(size)]
        for size in (1, 2, 7, 500)
        for upper_bound in (3, 200_000, 2**40)
    ]
    rows = [
        (key, *entry)
        for key, group in enumerate(groups)
        for entry in Counter(group).items()
    ]
    medians = exact_median(
        make.rows("key long, ms long, count long", *rows), ["key"], "ms"
    )
    assert values(medians) == [
        (key, median_low(group)) for key, group in enumerate(groups)
    ]
