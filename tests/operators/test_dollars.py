import pytest

from paytally.operators.dollars import (
    create_dollar_view,
    convert_to_dollars,
    convert_to_dollars_asof,
    with_day_rates,
)
from paytally.operators.joins import join_lookup
from tests.support.records import payment, rate
from tests.support.results import values


@pytest.fixture(autouse=True, params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", request.param)


def test_converts_only_completed_payments_from_valid_senders(make):
    status_cases = [
        payment(status=status) for status in ("Done", "done ", "queued", None)
    ]
    sender_cases = [
        payment(account_number_from=sender) for sender in (-1, None, -2, 5, 5)
    ]
    converted = convert_to_dollars(
        make.transactions(*status_cases, *sender_cases), make.rates(rate())
    )
    assert values(converted, "account_number_from") == [-2, 5, 5]


@pytest.mark.parametrize(
    ("currency", "rates", "expected"),
    [
        ("415", [rate(), rate(against="410")], ["5.00000000"]),
        (
            "415",
            [rate(), rate(div="4", time="2022-10-01 23:59")],
            ["2.50000000", "5.00000000"],
        ),
        ("415", [rate(time="2022-09-30 23:59"), rate(time="2022-10-02")], []),
        ("415", [rate(div="0")], [None]),
        ("USD", [rate("USD"), rate("usd")], ["5.00000000"]),
        ("420", [rate("420", "410", None), rate("420", "430")], ["10.00000000"]),
        ("420", [rate("420", "430")], []),
        ("420", [rate("420", "410"), rate("420", "420")], ["10.00000000"] * 2),
    ],
)
def test_payment_yields_one_row_per_matching_same_day_rate(
    make, currency, rates, expected
):
    converted = convert_to_dollars(
        make.transactions(payment(currency_code=currency)), make.rates(*rates)
    )
    assert values(converted, "amount_dollars") == expected


def test_dollar_view_can_be_replaced_and_queried_by_name(spark, make):
    for divisor in ("2", "4"):
        create_dollar_view(make.transactions(payment()), make.rates(rate(div=divisor)))
    assert values(spark.sql("SELECT amount_dollars FROM transactions_dollars")) == [
        "2.50000000"
    ]


def test_with_day_rates_preserves_all_transactions(make):
    transactions = make.transactions(
        payment(status="queued"),
        payment(currency_code=None),
        payment(transaction_dt=None),
    )
    converted = with_day_rates(
        transactions, make.rates(rate(), rate(against="410", div="5"))
    )
    assert values(converted, "currency_code_with", "amount_converted") == [
        (None, None),
        (None, None),
        ("410", "2.00000000"),
        ("420", "5.00000000"),
    ]


def test_asof_uses_latest_positive_rate_regardless_of_age(make):
    rates = make.rates(
        rate(div="1", time="2022-10-01 06:00"),
        rate(div="2", time="2022-10-01 12:00"),
        rate(div="0", time="2022-10-02"),
        rate(div="4", time="2022-10-05 12:00"),
    )
    expected = [
        (None, None),
        ("2022-10-01 05:59:59", None),
        ("2022-10-01 11:59:59", "1.00"),
        ("2022-10-01 12:00:00", "2.00"),
        ("2022-10-05 11:00:00", "2.00"),
        ("2030-01-01 00:00:00", "4.00"),
    ]
    transactions = make.transactions(
        *[payment(transaction_dt=ts) for ts, _ in expected]
    )
    converted = convert_to_dollars_asof(transactions, rates)
    assert values(converted, "transaction_dt", "currency_code_div") == expected


def test_asof_does_not_require_rate_for_dollar_payments(make):
    converted = convert_to_dollars_asof(
        make.transactions(payment(currency_code="420"), payment()), make.rates()
    )
    assert values(converted, "amount_dollars") == [None, "10.00000000"]


def test_far_future_rate_adds_one_row_to_asof_lookup(make, monkeypatch):
    def spy_join_lookup(df, lookup, *args):
        row_counts.append(lookup.count())
        return join_lookup(df, lookup, *args)

    row_counts = []
    monkeypatch.setattr("paytally.operators.dollars.join_lookup", spy_join_lookup)
    rates = make.rates(rate(time="2022-01-01"), rate(div="9.00", time="9999-12-31"))
    converted = convert_to_dollars_asof(make.transactions(payment()), rates)
    assert values(converted, "amount_dollars") == ["5.00000000"] and row_counts == [3]
