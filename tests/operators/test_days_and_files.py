from datetime import date

import pytest

from paytally.operators.calendar import list_transaction_days, expand_requested_days
from paytally.operators.days import DayRange
from paytally.operators.files import build_load_plan
from tests.support.records import payment
from tests.support.results import collect_in_order, values


@pytest.fixture
def staged(make):
    timestamps = [
        "2022-10-03",
        "2022-10-01 23:59:59.999",
        "2022-10-01",
        "2000-10-01",
        None,
    ]
    return make.transactions(
        *[payment(transaction_dt=ts, status="queued") for ts in timestamps]
    )


@pytest.mark.parametrize("last", [None, "", "2022-10-01"])
def test_range_without_end_date_defaults_to_single_day(last):
    assert DayRange.of("2022-10-01", last) == DayRange(
        date(2022, 10, 1), date(2022, 10, 1)
    )


def test_reversed_range_raises():
    with pytest.raises(ValueError, match="precedes"):
        DayRange.of("2022-10-02", "2022-10-01")


def test_transaction_days_are_sorted_and_numbered(staged):
    assert collect_in_order(list_transaction_days(staged), "date_text", "day_no") == [
        ("2000-10-01", 1),
        ("2022-10-01", 2),
        ("2022-10-03", 3),
    ]


def test_request_expands_only_to_transaction_days_in_range(make, staged):
    requests = make.rows(
        "request_id long, sdate string, edate string",
        (1, "2022-10-01", ""),
        (2, "2021-12-31", "2022-10-03"),
        (3, "2022-10-03", "2022-10-01"),
        (4, "2022-10-01 ", None),
        (5, "2022-10-01", "2022-10-32"),
        (6, None, "2022-10-03"),
    )
    assert values(expand_requested_days(requests, staged)) == [
        (1, "2022-10-01", 2),
        (2, "2022-10-01", 2),
        (2, "2022-10-03", 1),
    ]


def test_load_plan_orders_new_files_by_first_number_then_name(make):
    expected = [
        (None, "BATCH_1.csv", "ignored", 1),
        (None, "batch_3.csv", "transactions", 3),
        (1, "batch_99999999999999999999.csv", "transactions", -1),
        (2, "currencies.csv", "currencies", -1),
        (3, "batch_2.csv", "transactions", 2),
        (4, "currencies_batch_007_1.csv", "currencies", 7),
        (5, "batch_10.csv", "transactions", 10),
    ]
    listing = make.rows("file_name string", *[(row[1],) for row in expected])
    loaded_files = make.rows(
        "file_name string", ("batch_3.csv",), ("Batch_2.csv",), ("gone.csv",)
    )
    plan = build_load_plan(listing, loaded_files)
    assert values(plan, "load_position", "file_name", "route", "load_seq") == expected
