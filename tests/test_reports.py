"""Check report rows and column types against hand-computed results for small inputs."""

import pytest

from paytally.queries.catalog import QUERIES
from tests.support.odd_tables import write_tables
from tests.support.records import (
    payment,
    payment_line,
    payment_message,
    rate,
    kafka_record,
    uuid,
)
from tests.support.results import values

# These dates span a week boundary (Sunday to Monday) and a month boundary (Monday to Tuesday).
SUNDAY = "2022-10-30"
MONDAY = "2022-10-31"
TUESDAY = "2022-11-01"
RATES = [rate(time=day) for day in (SUNDAY, MONDAY, TUESDAY)]
METRIC_TYPES = "decimal(18,2) bigint decimal(18,2) bigint"


def make_payment(day, amount="10.00", to=2, by=1, **overrides):
    account_fields = {"account_number_from": by, "account_number_to": to}
    return payment(transaction_dt=day, amount=amount, **account_fields, **overrides)


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a report, checks its column types and returns its sorted rows."""

    def run_report(name, expected_types, transactions=(), rates=RATES, **extra_tables):
        tables = {
            "staged_transactions": transactions,
            "staged_currencies": rates,
            **extra_tables,
        }
        result_df = QUERIES[name](spark, write_tables(tmp_path, tables))
        assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
        return values(result_df)

    return run_report


def test_mart_has_one_row_per_rate_timestamp_and_rounds_half_away_from_zero(report):
    rows = [make_payment(SUNDAY, "0.01"), make_payment(MONDAY, "-0.01", to=None)]
    rates = [*RATES, rate(time=f"{SUNDAY} 18:00", div="0.00")]
    expected_types = f"timestamp_ntz date string {METRIC_TYPES}"
    assert report("mart_by_rate_timestamp", expected_types, rows, rates) == [
        (f"{SUNDAY} 00:00:00", SUNDAY, "420", "0.01", 1, "1.00", 1),
        (f"{SUNDAY} 18:00:00", SUNDAY, "420", None, 1, "1.00", 1),
        (f"{MONDAY} 00:00:00", MONDAY, "420", "-0.01", 1, None, 0),
    ]


def test_mart_by_currency_counts_distinct_senders(report):
    rows = [make_payment(SUNDAY, "0.01", by=sender) for sender in [1, *range(1, 9)]]
    rows += [
        make_payment(SUNDAY, currency_code="420"),
        make_payment(MONDAY, currency_code="420"),
    ]
    rates = [*RATES, rate("420", "410", time=SUNDAY)]
    assert report("mart_by_currency", f"date string {METRIC_TYPES}", rows, rates) == [
        (SUNDAY, "415", "0.05", 9, "1.13", 8),
        (SUNDAY, "420", "10.00", 1, "1.00", 1),
    ]


def test_weeks_start_on_monday_and_accounts_are_counted_once_per_period(report):
    rows = [
        make_payment(f"{SUNDAY} 23:59:59.999"),
        make_payment(MONDAY),
        make_payment(TUESDAY, to=3),
    ]
    assert report("mart_by_period", f"string date {METRIC_TYPES}", rows) == [
        ("month", "2022-10-01", "10.00", 2, "2.00", 1),
        ("month", TUESDAY, "5.00", 1, "1.00", 1),
        ("week", "2022-10-24", "5.00", 1, "1.00", 1),
        ("week", MONDAY, "10.00", 2, "1.00", 2),
    ]


def test_null_country_is_not_treated_as_subtotal(report):
    rows = [make_payment(SUNDAY), make_payment(MONDAY, None, country=None)]
    expected_types = "date string string string decimal(38,2) bigint bigint"
    assert [
        row[1:] for row in report("mart_country_type_subtotals", expected_types, rows)
    ] == [
        ("all", None, None, "5.00", 2, 1),
        ("country", None, None, None, 1, 1),
        ("country", "varelia", None, "5.00", 1, 1),
        ("country_type", None, "fee", None, 1, 1),
        ("country_type", "varelia", "fee", "5.00", 1, 1),
        ("type", None, "fee", "5.00", 2, 1),
    ]


def test_late_drift_counts_midnight_load_as_on_time(report):
    load_times = [
        f"{SUNDAY} 13:00",
        f"{SUNDAY} 13:00",
        MONDAY,
        f"{MONDAY} 00:00:00.001",
    ]
    rows = [
        *[make_payment(SUNDAY, loaded_at=time) for time in load_times],
        make_payment(MONDAY, loaded_at="2022-11-05"),
    ]
    assert report(
        "mart_late_drift", "date timestamp_ntz" + " bigint decimal(38,2)" * 3, rows
    ) == [
        (SUNDAY, f"{SUNDAY} 13:00:00", 2, "10.00", 3, "15.00", 4, "20.00"),
        (MONDAY, "2022-11-05 00:00:00", 1, "5.00", 0, None, 1, "5.00"),
    ]


def test_key_duplicates_use_null_safe_equality_and_skip_null_keys(report):
    rows = [
        make_payment(SUNDAY, None),
        make_payment(SUNDAY, None),
        make_payment(SUNDAY, loaded_at=MONDAY),
    ]
    rows += [
        make_payment(SUNDAY, operation_id=uuid().upper()),
        make_payment(None),
        make_payment(None),
    ]
    expected_types = "string timestamp_ntz bigint bigint timestamp_ntz timestamp_ntz"
    assert report("transaction_key_duplicates", expected_types, rows) == [
        (
            uuid(),
            f"{SUNDAY} 00:00:00",
            3,
            2,
            "2022-10-01 13:00:00",
            f"{MONDAY} 00:00:00",
        )
    ]


def test_profile_treats_empty_strings_as_non_null_and_measures_length_in_code_points(
    report,
):
    rows = [
        make_payment(SUNDAY, None, country=country)
        for country in ("", "", "a", "A", "🙂🙂", None)
    ]
    profile = report("staging_profile", "string string" + " bigint" * 5, rows)
    stats_by_column = {
        row[1]: row[2:] for row in profile if row[0] == "staged_transactions"
    }
    assert len(profile) == 14
    assert (stats_by_column["country"], stats_by_column["amount"]) == (
        (6, 1, 4, 2, 2),
        (6, 6, 0, 0, None),
    )


def test_feed_reconciliation_normalizes_case_duplicates_and_empty_strings(report):
    lines = [
        payment_line(operation_id=uuid(n).upper(), country="") for n in (1, 1, 2, 3)
    ]
    message_values = [
        payment_message(operation_id=uuid(n), country="") for n in (1, 2, 4, 5)
    ]
    message_values.append(payment_message("9.00", operation_id=uuid(2), country=""))
    feeds = {
        "bucket_lines": [
            {"line_id": line_id, "file_name": "batch.csv", "line_text": line}
            for line_id, line in enumerate(lines)
        ],
        "topic_messages": [
            kafka_record(offset, value) for offset, value in enumerate(message_values)
        ],
    }
    reconciliation = report("feed_reconciliation", "date" + " bigint" * 4, **feeds)
    assert reconciliation == [("2022-10-01", 1, 2, 1, 1)]


def test_rate_calendar_forward_fills_last_positive_rate(report):
    rates = [rate(time=SUNDAY), rate(div="3.00", time=f"{SUNDAY} 18:00")]
    rates += [rate(div="0.00", time=MONDAY), rate(div="2.50", time=TUESDAY)]
    rates.append(rate("430", time=MONDAY))
    expected_types = "string string date decimal(5,2) int decimal(6,2)"
    assert report("rate_calendar_filled", expected_types, rates=rates) == [
        ("415", "420", SUNDAY, "3.00", 0, None),
        ("415", "420", MONDAY, "3.00", 1, "0.00"),
        ("415", "420", TUESDAY, "2.50", 0, "-0.50"),
        ("430", "420", MONDAY, "2.00", 0, None),
        ("430", "420", TUESDAY, "2.00", 1, "0.00"),
    ]


def test_cross_rates_use_shortest_path_and_break_ties_by_lowest_currency_code(report):
    edges = [("A", "420", "2"), ("B", "420", "8"), ("B", "A", "1")]
    edges += [("C", "B", "1"), ("C", "A", "4")]
    rates = [rate(*edge, SUNDAY) for edge in [*edges, ("420", "D", "2")]]
    expected_types = "date string int string double double"
    assert report(
        "cross_rates_to_dollars",
        expected_types,
        [make_payment(SUNDAY, currency_code="C")],
        rates,
    ) == [
        (SUNDAY, "A", 1, "420", 2.0, None),
        (SUNDAY, "B", 1, "420", 8.0, None),
        (SUNDAY, "C", 2, "A", 8.0, 1.25),
    ]


def test_running_net_sums_rounded_daily_totals_and_counts_self_transfers_in_both_directions(
    report,
):
    rows = [
        make_payment(SUNDAY, "0.01"),
        make_payment(MONDAY, "0.01", to=None),
        make_payment(MONDAY, by=2),
    ]
    assert report("account_daily_flow", "bigint date" + " decimal(38,2)" * 3, rows) == [
        (1, SUNDAY, "0.00", "0.01", "-0.01"),
        (1, MONDAY, "0.00", "0.01", "-0.02"),
        (2, SUNDAY, "0.01", "0.00", "0.01"),
        (2, MONDAY, "5.00", "5.00", "0.01"),
    ]


def test_top_receivers_tie_on_rounded_total(report):
    rows = [
        make_payment(SUNDAY, "0.01" if receiver < 6 else "0.02", to=receiver)
        for receiver in range(1, 13)
    ]
    rows += [make_payment(SUNDAY, to=99), make_payment(SUNDAY, to=None)]
    top_receivers = report(
        "top_receivers_daily", "date int bigint decimal(38,2) bigint", rows
    )
    tied_rows = [(account + 1, account, "0.01") for account in range(1, 10)]
    assert [row[1:4] for row in top_receivers] == [(1, 99, "5.00"), *tied_rows]


def test_cohorts_are_assigned_by_first_payment_week(report):
    rows = [
        make_payment(SUNDAY),
        make_payment(SUNDAY, by=2),
        make_payment(MONDAY),
        make_payment(TUESDAY),
        make_payment(MONDAY, by=3),
    ]
    assert report(
        "account_cohort_retention", "date int bigint bigint double", rows
    ) == [
        ("2022-10-24", 0, 2, 2, 1.0),
        ("2022-10-24", 1, 1, 2, 0.5),
        (MONDAY, 0, 1, 1, 1.0),
    ]


def test_load_delay_buckets_have_inclusive_upper_bounds(report):
    load_times = [
        "2022-10-29 23:59:59.999",
        SUNDAY,
        f"{SUNDAY} 02:00",
        MONDAY,
        f"{MONDAY} 00:00:00.001",
    ]
    rows = [make_payment(SUNDAY, loaded_at=time) for time in load_times]
    delays = report("staging_load_delays", "date" + " bigint" * 5, rows)
    assert delays == [(SUNDAY, 1, 2, 1, 1, 86_400_001)]


def test_rate_is_suspect_if_null_or_more_than_twice_neighbouring_rates(report):
    days = [f"2022-10-{day}" for day in range(24, 31)]
    divisors = ["2.00", "2.00", "4.00", "2.00", "4.01", "2.00", None]
    rates = [rate(div=divisor, time=day) for day, divisor in zip(days, divisors)]
    expected_types = (
        "timestamp_ntz string decimal(5,2) decimal(5,2) string bigint decimal(38,2)"
    )
    assert [
        row[2:]
        for row in report(
            "suspect_rates", expected_types, [make_payment(days[4])], rates
        )
    ] == [
        ("4.01", "2.00", "outlier", 1, "10.00"),
        (None, "2.00", "no_value", 0, None),
    ]
