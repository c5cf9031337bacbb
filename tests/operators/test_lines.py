"""Test line parsing and validation. All malformed lines here are synthetic."""

import pytest

from paytally.operators.lines import validate_lines, rate_line_order
from paytally.operators.rows import accepted, first_per_key
from paytally.schemas import (
    CURRENCIES,
    RATE_SCHEMA,
    RATE_KEY,
    TRANSACTION,
    TRANSACTIONS,
)
from tests.support.records import payment_line, rate_line, uuid
from tests.support.results import collect_in_order, get_physical_plan, values


def validate_payment_lines(make, *lines):
    return validate_lines(make.lines("batch_1.csv", *lines), TRANSACTIONS)


@pytest.mark.parametrize(
    ("field", "readings"),
    [
        ("operation_id", {uuid().upper(): uuid().upper()}),
        (
            "account_number_to",
            {"": None, "-1": -1, "007": 7, str(2**63 - 1): 2**63 - 1},
        ),
        (
            "country",
            {"": None, ' "a" ': ' "a" ', "\U0001f600" * 128: "\U0001f600" * 128},
        ),
        (
            "amount",
            {
                "": None,
                "7": "7.00",
                "0.905": "0.91",
                "-0.905": "-0.91",
                "0.00" + "4" + "9" * 60: "0.00",
                "0" * 60 + "1.5": "1.50",
                "9999999999999999.994": "9999999999999999.99",
            },
        ),
        (
            "transaction_dt",
            {
                "2022-10-01": "2022-10-01 00:00:00",
                "2024-02-29 23:59:59.9999999999": "2024-02-29 23:59:59.999000",
                "2022-03-13 02:30:00.5": "2022-03-13 02:30:00.500000",
            },
        ),
    ],
)
def test_parses_valid_fields(make, field, readings):
    validated = validate_payment_lines(
        make, *[payment_line(**{field: text}) for text in readings]
    )
    assert collect_in_order(validated, field, "reason") == [
        (value, None) for value in readings.values()
    ]


@pytest.mark.parametrize(
    ("field", "texts", "reason"),
    [
        ("operation_id", [""], "missing_key"),
        ("transaction_dt", [""], "missing_key"),
        (
            "operation_id",
            [uuid()[1:], f"{uuid()}0", uuid().replace("a", "g")],
            "bad_value",
        ),
        (
            "account_number_from",
            ["+1", " 1", "1.0", "-", "\u0661", str(2**63)],
            "bad_value",
        ),
        (
            "amount",
            ["1e3", ".5", "5.", "NaN", '"5"', "9999999999999999.995"],
            "bad_value",
        ),
        (
            "transaction_dt",
            [
                "2022-02-29",
                "0000-01-01",
                "2022-10-1",
                "2022-10-01T12:00:00",
                "2022-10-01 12:00",
                "2022-10-01 24:00:00",
                "2022-10-01 23:59:60",
                "2022-10-01 12:00:00Z",
                "2022-10-01 12:00:00\r",
            ],
            "bad_value",
        ),
        ("currency_code", ["4200"], "too_long"),
        ("country", ["x" * 129], "too_long"),
        ("status", ["x" * 33], "too_long"),
        ("transaction_type", ["x" * 33], "too_long"),
        ("country", ["a,b", '"a,b"'], "field_count"),
    ],
)
def test_rejects_invalid_fields_with_reason(make, field, texts, reason):
    lines = [payment_line(**{field: text}) for text in texts]
    assert collect_in_order(
        validate_payment_lines(make, *lines), "line_text", "reason"
    ) == [(line, reason) for line in lines]


def test_first_failed_check_determines_rejection_reason(make):
    header = ",".join(TRANSACTION.names)
    multi_error_line = payment_line(operation_id="", amount="x", currency_code="4200")
    validated = validate_payment_lines(
        make,
        "",
        multi_error_line,
        payment_line(amount="x", currency_code="4200"),
        header,
    )
    assert collect_in_order(validated, "reason") == [
        "field_count",
        "missing_key",
        "bad_value",
        "bad_value",
    ]


def test_rate_lines_use_rate_schema_field_order_and_range(make):
    lines = [
        rate_line(div="0.905"),
        rate_line(div=""),
        rate_line(div="999.995"),
        rate_line(""),
    ]
    validated = validate_lines(make.lines("currencies.csv", *lines), CURRENCIES)
    assert collect_in_order(validated, "reason") == [
        None,
        None,
        "bad_value",
        "missing_key",
    ]
    assert collect_in_order(accepted(validated), *RATE_SCHEMA.names) == [
        ("2022-10-01 00:00:00", "415", "420", "0.91"),
        ("2022-10-01 00:00:00", "415", "420", None),
    ]


def test_rate_deduplication_prefers_first_file_then_smallest_rate(make):
    file_2_lines = make.lines(
        "currencies_2.csv", *[rate_line(div=divisor) for divisor in ("", "5", "3")]
    )
    file_10_lines = make.lines("currencies_10.csv", rate_line(div="1"))
    candidates = accepted(validate_lines(file_10_lines.union(file_2_lines), CURRENCIES))
    deduplicated = first_per_key(candidates, RATE_KEY, rate_line_order())
    assert values(deduplicated, "file_name", "currency_code_div") == [
        ("currencies_2.csv", "3.00")
    ]


def test_downstream_filters_do_not_duplicate_split_expression(spark, sample_tables):
    lines = spark.read.parquet(f"{sample_tables}/bucket_lines.parquet")
    filtered = accepted(validate_lines(lines, TRANSACTIONS)).filter(
        "amount > 100 AND status = 'done'"
    )
    assert get_physical_plan(filtered).count("split(") == 1
