from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from paytally.operators import mart
from paytally.operators.days import DAY
from paytally.operators.dollars import convert_to_dollars
from paytally.queries import audits
from paytally.queries.mart import mart_daily, mart_one_day
from tests.support.records import payment, rate
from tests.support.results import get_physical_plan, values


def make_dollar_rows(make, *payments, div="2"):
    days = {row["transaction_dt"][:10] for row in payments}
    rates = make.rates(*[rate(div=div, time=day) for day in days])
    return convert_to_dollars(make.transactions(*payments), rates)


def test_account_count_uses_distinct_non_null_receivers(make):
    converted = make_dollar_rows(
        make, *[payment(account_number_to=receiver) for receiver in (7, 7, -1, None)]
    )
    assert values(mart.build_daily_mart(converted)) == [
        ("2022-10-01", "420", "20.00", 4, "1.50", 2)
    ]


def test_keeps_day_with_only_null_receivers_and_amounts(make):
    converted = make_dollar_rows(make, payment(account_number_to=None, amount=None))
    assert values(mart.build_daily_mart(converted)) == [
        ("2022-10-01", "420", None, 1, None, 0)
    ]


def test_total_is_rounded_only_after_final_aggregation(make):
    payments = [
        payment(amount="0.01", account_number_to=receiver) for receiver in range(5)
    ]
    assert values(
        mart.build_daily_mart(make_dollar_rows(make, *payments, div="3")),
        "amount_total",
    ) == ["0.02"]


def test_total_is_null_on_decimal_overflow(make):
    converted = make_dollar_rows(make, payment(amount="9999999999999999.99"), div="0.5")
    assert values(
        mart.build_daily_mart(converted), "amount_total", "cnt_transactions"
    ) == [(None, 1)]


def test_merged_batch_totals_count_each_account_once(make):
    batch = mart.aggregate_by_account(
        make_dollar_rows(make, payment(), payment(account_number_to=3)), [DAY]
    )
    merged = mart.build_daily_mart_from_totals(batch.union(batch))
    assert values(merged) == [("2022-10-01", "420", "20.00", 4, "2.00", 2)]


def test_rolling_week_counts_each_account_once(make):
    receiver_days = [(1, "01"), (2, "01"), (1, "07"), (1, "08"), (3, "15")]
    payments = [
        payment(account_number_to=receiver, transaction_dt=f"2022-10-{day}")
        for receiver, day in receiver_days
    ]
    rolling_mart = mart.build_rolling_mart(make_dollar_rows(make, *payments))
    assert values(
        rolling_mart,
        "date_update",
        "cnt_transactions",
        "cnt_accounts_make_transactions",
    ) == [
        ("2022-10-01", 2, 2),
        ("2022-10-07", 3, 2),
        ("2022-10-08", 2, 1),
        ("2022-10-15", 1, 1),
    ]


def test_audits_reconcile_with_mart_transaction_count(spark, odd_tables):
    def sum_metric(query, metric_expr):
        return query(spark, odd_tables).select(F.sum(expr(metric_expr))).first()[0]

    completed_count = sum_metric(
        audits.mart_reconciliation, "staged_rows - not_done - excluded_sender"
    )
    dropped_count = sum_metric(audits.transactions_without_rate, "row_count")
    surplus_count = sum_metric(audits.rate_fanout_report, "surplus_rows")
    assert dropped_count > 0 and surplus_count > 0
    assert (
        sum_metric(mart_daily, "cnt_transactions")
        == completed_count - dropped_count + surplus_count
    )


def test_mart_prunes_columns_and_shuffles_only_aggregates(spark, sample_tables):
    plan = get_physical_plan(mart_daily(spark, sample_tables))
    assert (
        "EqualTo(status,done)" in plan
        and "Not(EqualTo(account_number_from,-1))" in plan
    )
    assert "operation_id" not in plan and "country" not in plan
    assert "BroadcastHashJoin" in plan and "partial_sum" in plan
    assert plan.count("hashpartitioning") == 2


def test_day_filter_is_pushed_down_to_both_scans(spark, sample_tables):
    plan = get_physical_plan(mart_one_day(spark, sample_tables))
    assert (
        "GreaterThanOrEqual(transaction_dt," in plan
        and "LessThan(transaction_dt," in plan
    )
    assert "GreaterThanOrEqual(date_update," in plan
