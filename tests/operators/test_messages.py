"""Tests for message parsing and validation. All malformed messages are synthetic."""

import pytest
from pyspark.sql.functions import col

from paytally.operators import messages
from paytally.operators.messages import validate_messages
from paytally.schemas import RATE_SCHEMA, TRANSACTION
from tests.support.records import (
    encode_envelope,
    payment_json,
    payment_message,
    rate_json,
    rate_message,
)
from tests.support.results import collect_in_order, get_physical_plan

parametrize_payload_formats = pytest.mark.parametrize(
    "nested", [False, True], ids=["quoted", "nested"]
)


def check_messages_with_field(make, field, raw_values, nested):
    payloads = [payment_json(**{field: raw_value}) for raw_value in raw_values]
    envelopes = [
        encode_envelope("TRANSACTION", payload, nested) for payload in payloads
    ]
    return validate_messages(make.messages(*envelopes))


@parametrize_payload_formats
@pytest.mark.parametrize(
    ("field", "readings"),
    [
        (
            "account_number_to",
            {None: None, "null": None, "-0": 0, str(-(2**63)): -(2**63)},
        ),
        (
            "amount",
            {
                "7": "7.00",
                "1.005": "1.01",
                "-1.005": "-1.01",
                "1.00499999999999999999": "1.00",
                "1.004" + "9" * 50: "1.00",
                "9999999999999999.994": "9999999999999999.99",
                "1005e-3": "1.01",
                "1.234567890123456785E15": "1234567890123456.79",
                "1e-999999999": "0.00",
                "0e999": "0.00",
            },
        ),
        (
            "currency_code",
            {"420": "420", "4.5": "4.5", '""': "", '" 4"': " 4", "[1]": "[1]"},
        ),
        (
            "country",
            {
                "true": "true",
                '{"b":1,"a":2}': '{"b":1,"a":2}',
                r'"\u00e9\n"': "\u00e9\n",
            },
        ),
        ("currency_code", {"1e2": "1e2", "-0": "-0", '"1.0"': "1.0", '"0"': "0"}),
        ("operation_id", {"12345678901234567890.5": "12345678901234567890.5"}),
        ("country", {text: text for text in ("1e999", '[1.10,"2.20",{"a\\"3":1E-7}]')}),
        (
            "transaction_dt",
            {
                '"2022-03-13T02:30:00"': "2022-03-13 02:30:00",
                '"2022-10-01 23:59:59.9999999"': "2022-10-01 23:59:59.999000",
            },
        ),
    ],
)
def test_parses_valid_field_values(make, field, readings, nested):
    validated_df = check_messages_with_field(make, field, readings, nested)
    assert collect_in_order(validated_df, field, "reason") == [
        (value, None) for value in readings.values()
    ]


@parametrize_payload_formats
@pytest.mark.parametrize(
    ("field", "texts", "reason"),
    [
        ("operation_id", [None, "null"], "missing_key"),
        ("transaction_dt", [None, "null"], "missing_key"),
        ("operation_id", [f'"{"x" * 37}"'], "bad_field"),
        (
            "account_number_from",
            ["7.0", "1e2", '"7"', '""', "true", "[]", str(2**63)],
            "bad_field",
        ),
        (
            "amount",
            ['"7"', "false", "{}", "9999999999999999.995", "1e16", "1e999"],
            "bad_field",
        ),
        ("amount", ['{"a":1,"a":2}', "[1]"], "bad_field"),
        ("currency_code", ['"4200"', "420.0", "4.50", "true"], "bad_field"),
        (
            "transaction_dt",
            [
                '""',
                '"2022-10-01"',
                '"2022-02-29T00:00:00"',
                '"2022-10-01T00:00:00Z"',
                "1664582400",
            ],
            "bad_field",
        ),
    ],
)
def test_nulls_invalid_field_and_preserves_other_fields(
    make, field, texts, reason, nested
):
    validated_df = check_messages_with_field(make, field, texts, nested)
    assert collect_in_order(validated_df, field, "status", "reason") == [
        (None, "done", reason)
    ] * len(texts)
    assert messages.select_valid_transactions(validated_df).isEmpty()
    assert messages.select_transactions_lenient(validated_df).count() == len(texts)


VALID_MESSAGE = payment_message()
INVALID_MESSAGES_BY_REASON = {
    "bad_envelope": [
        None,
        b"",
        b"null",
        b'"text"',
        VALID_MESSAGE[:-1],
        VALID_MESSAGE + b" x",
        VALID_MESSAGE + b"," + VALID_MESSAGE,
        VALID_MESSAGE + b",null]}",
        VALID_MESSAGE + b',{}],"more":[1',
        b"[" + VALID_MESSAGE + b"]",
        VALID_MESSAGE.replace(b"varelia", b"\xff"),
        b"{'object_type':'TRANSACTION'}",
        b'{"object_type":"TRANSACTION","payload":{"amount":NaN}}',
        b'{"object_type":"TRANSACTION","payload":{"amount":01}}',
        b'{"object_type":"TRANSACTION","payload":"a\\qb"}',
    ],
    "unknown_type": [
        b"{}",
        *[
            encode_envelope(object_type, payment_json())
            for object_type in ("transaction", None, 1)
        ],
    ],
    "bad_payload": [
        b'{"object_type":"TRANSACTION"}',
        *[
            encode_envelope("TRANSACTION", payload, nested=True)
            for payload in ("null", "7", "[{}]")
        ],
        *[
            encode_envelope("CURRENCY", payload)
            for payload in ("", "null", "[{}]", '"{}"', "{} {}")
        ],
        encode_envelope("TRANSACTION", payment_json()[:-1]),
        encode_envelope("TRANSACTION", payment_json() + ",null]}"),
        encode_envelope("TRANSACTION", payment_json(amount="1.")),
    ],
}


@pytest.mark.parametrize("reason", INVALID_MESSAGES_BY_REASON)
def test_preserves_raw_bytes_of_invalid_messages(make, reason):
    validated_df = validate_messages(make.messages(*INVALID_MESSAGES_BY_REASON[reason]))
    assert collect_in_order(validated_df, "msg_value", "reason") == [
        (message, reason) for message in INVALID_MESSAGES_BY_REASON[reason]
    ]


def test_ignores_json_formatting_and_unknown_fields(make):
    payload = payment_json(extra='{"payload":{"amount":1}}', currency_with_div='"x"')
    spaced = f' {{ "payload" : {payload} ,\n"object_type" : "TRANSACTION" }}\n'.encode()
    escaped = spaced.replace(b'"payload" :', rb'"p\u0061yload" :')
    messages_df = make.messages(
        VALID_MESSAGE, spaced, escaped, encode_envelope("TRANSACTION", payload)
    )
    baseline, *variants = collect_in_order(
        messages.select_valid_transactions(validate_messages(messages_df)),
        *TRANSACTION.names,
    )
    assert variants == [baseline] * 3


def test_maps_rates_to_table_schema_and_allows_null_currency_codes(make):
    messages_df = make.messages(
        encode_envelope(
            "CURRENCY", rate_json(currency_code="420", currency_with_div="0.905")
        ),
        rate_message(currency_code=None).replace(b"CURRENCY", rb"CU\u0052RENCY"),
        rate_message("999.995"),
        rate_message(date_update=None),
        payment_message(country="CURRENCY"),
    )
    expected = [
        ("2022-10-01 00:00:00", "420", "420", "0.91"),
        ("2022-10-01 00:00:00", None, "420", "2.00"),
    ]
    assert (
        collect_in_order(
            messages.select_valid_rates(validate_messages(messages_df)),
            *RATE_SCHEMA.names,
        )
        == expected
    )
    assert (
        collect_in_order(messages.parse_rate_messages(messages_df), *RATE_SCHEMA.names)
        == expected
    )


def test_parses_envelopes_of_any_object_type(make):
    messages_df = make.messages(
        b'{"object_id":7,"object_type":" x","sent_dttm":"2022-10-01T01:02:03.4567","payload":"?"}',
        b'{"sent_dttm":"yesterday","payload":null}',
        b'{"object_id":',
        b'{"object_id":1.10,"object_type":"a.b"}',
    )
    columns = "object_id", "object_type", "sent_dttm", "has_payload"
    assert collect_in_order(messages.parse_envelopes(messages_df), *columns) == [
        ("7", " x", "2022-10-01 01:02:03.456000", True),
        (None, None, None, False),
        ("1.10", "a.b", None, False),
    ]


def test_case_normalization_changes_only_object_type(make):
    payload = payment_json(country='"currency"')
    messages_df = make.messages(
        encode_envelope("Transaction", payload, nested=True), b"\xff"
    )
    normalized = collect_in_order(
        messages_df, messages.with_upper_case_type(col("msg_value"))
    )
    assert normalized == [encode_envelope("TRANSACTION", payload, nested=True), None]


def test_filters_do_not_duplicate_json_parsing(spark, sample_tables):
    validated_df = validate_messages(
        spark.read.parquet(f"{sample_tables}/topic_messages.parquet")
    )
    filtered_df = messages.select_valid_transactions(validated_df).filter(
        "amount > 100 AND status = 'done'"
    )
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        validated_df
    ).count("from_json")
