import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import col

from paytally.functions.money import (
    control_total,
    converted_amount,
    count_ratio,
    dollar_amount,
)
from tests.support.results import collect_in_order

QUOTES_SCHEMA = "amount decimal(18,2), currency_code_div decimal(5,2)"
MAX_AMOUNT = "9999999999999999.99"


def test_conversion_is_exact_to_eight_decimals(make):
    rng = random.Random(1)
    cents = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in (3, 9, 18)
        for _ in range(300)
    ]
    quotes = [
        (Decimal(value) / 100, Decimal(rng.randrange(1, 99_999)) / 100)
        for value in cents
    ]
    # The first two cases are exact ties when rounding to eight decimal places.
    edge_cases = [
        ("0.01", "5.12"),
        ("-0.01", "5.12"),
        (MAX_AMOUNT, "0.01"),
        (MAX_AMOUNT, "-999.99"),
    ]
    quotes += [tuple(map(Decimal, edge_case)) for edge_case in edge_cases]

    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            f"{(amount / rate).quantize(Decimal('1e-8')):f}" for amount, rate in quotes
        ]
    assert (
        collect_in_order(make.rows(QUOTES_SCHEMA, *quotes), converted_amount())
        == expected
    )


def test_conversion_returns_null_for_null_input_or_zero_rate(make):
    quotes_df = make.rows(
        QUOTES_SCHEMA, ("1.00", "0.00"), ("1.00", None), (None, "2.00")
    )
    assert collect_in_order(quotes_df, converted_amount()) == [None, None, None]


def test_dollar_amounts_ignore_exchange_rate(make):
    rows = [("6.00", "0.00", "420"), ("6.00", "3.00", "420"), ("6.00", "3.00", "0420")]
    quotes_df = make.rows(f"{QUOTES_SCHEMA}, currency_code string", *rows)
    assert collect_in_order(quotes_df, dollar_amount()) == [
        "6.00000000",
        "6.00000000",
        "2.00000000",
    ]


def test_control_total_can_exceed_input_precision(make):
    amounts_df = make.rows("amount decimal(18,2)", *[(MAX_AMOUNT,)] * 100, (None,))
    assert collect_in_order(amounts_df, control_total("amount")) == [
        "999999999999999999.00"
    ]


def test_count_ratio_rounds_half_up_and_is_null_for_zero_denominator(make):
    counts_df = make.rows("rows long, accounts long", (201, 200), (2, 3), (0, 0))
    ratio = count_ratio(col("rows"), col("accounts"))
    assert collect_in_order(counts_df, ratio) == ["1.01", "0.67", None]
