"""Tests for streaming dollar conversion. Malformed and unusually encoded messages are synthetic."""

from unittest.mock import patch

from paytally.storage.tables import Table
from paytally.streaming.dollars import (
    TopicRateJoin,
    convert_with_stored_rates,
    converted_payments_table,
)
from tests.support.failures import inject_partition_write_failure, failing_write
from tests.support.records import (
    encode_envelope,
    payment_json,
    payment_message,
    rate,
    rate_message,
    kafka_record,
)
from tests.support.results import get_physical_operators, values


def test_converts_payments_using_rates_stored_at_processing_time(
    make, messages, warehouse, runner
):
    for offset, rates in enumerate(
        [[rate()], [rate(), rate(div="4.00", time="2022-10-01 18:00")]]
    ):
        unmatched_payment = payment_message(currency_code="430")
        messages.add(
            kafka_record(offset, payment_message()),
            kafka_record(offset, unmatched_payment, partition=1),
        )
        rates_df = make.rates(*rates)
        convert_with_stored_rates(
            messages.stream(), lambda _: rates_df, warehouse, runner
        )
    converted = values(
        converted_payments_table(warehouse).read(), "msg_offset", "amount_dollars"
    )
    assert converted == [(0, "5.00000000"), (1, "2.50000000"), (1, "5.00000000")]


def test_join_buffers_unmatched_payments_and_uses_earliest_rate_message(
    messages, warehouse, runner
):
    def process_records(*records):
        messages.add(*records)
        join = TopicRateJoin(warehouse)
        join.run(messages.stream(), runner)
        return values(join.read(), "msg_offset", "currency_code_div")

    assert process_records(kafka_record(0, payment_message())) == []

    messages.add(kafka_record(1, rate_message("2.00"), time="2022-11-01"))
    with inject_partition_write_failure("2022-10-01"):
        TopicRateJoin(warehouse).run(messages.stream(), runner)
    duplicate_rate = kafka_record(3, rate_message("3.00"), time="2022-11-02")
    assert process_records(kafka_record(2, payment_message()), duplicate_rate) == [
        (0, "2.00"),
        (2, "2.00"),
    ]

    earlier_rate = kafka_record(0, rate_message("4.00"), partition=1, time="2022-10-20")
    assert process_records(earlier_rate) == [(0, "4.00"), (2, "4.00")]


def test_converts_batch_without_rereading_its_payments(messages, warehouse, runner):
    messages.add(kafka_record(0, payment_message()), kafka_record(1, rate_message()))
    join = TopicRateJoin(warehouse)
    operators_by_path = {}
    original_append = Table.append

    def spy_append(table, df, batch):
        operators_by_path[table.path] = get_physical_operators(df)
        original_append(table, df, batch)

    with patch.object(Table, "append", spy_append):
        join.run(messages.stream(), runner)
    assert values(join.read(), "amount_dollars") == ["5.00000000"]
    # The only Parquet scans are for rates and for payments from earlier batches.
    assert operators_by_path[join._converted.path].count("Scan parquet") == 2


def test_replay_converts_stored_payments_exactly_once(messages, warehouse, runner):
    messages.add(kafka_record(0, payment_message()), kafka_record(1, rate_message()))
    join = TopicRateJoin(warehouse)
    with failing_write(join._converted):
        join.run(messages.stream(), runner)
    join.run(messages.stream(), runner)
    assert values(join.read(), "amount_dollars") == ["5.00000000"]


def test_join_parses_only_candidate_payments_and_rates(messages, warehouse, runner):
    raw_messages = [
        payment_message(),
        payment_message(status="queued"),
        rate_message(),
        b"cut",
        None,
    ]
    messages.add(
        *[kafka_record(offset, value) for offset, value in enumerate(raw_messages)]
    )
    parsed_offsets = []

    def capture_offsets(join, validated_df, batch):
        parsed_offsets.extend(values(validated_df, "msg_offset"))

    with patch.object(TopicRateJoin, "_store", capture_offsets):
        TopicRateJoin(warehouse).run(messages.stream(), runner)
    assert parsed_offsets == [0, 2]


def _escape_first_char(word):
    return rf"\u{ord(word[0]):04x}{word[1:]}"


def test_join_keeps_escaped_and_duplicate_payments_and_drops_ineligible_ones(
    messages, warehouse, runner
):
    join = TopicRateJoin(warehouse)
    escaped_payload = payment_json(status=f'"{_escape_first_char("done")}"')
    messages.add(kafka_record(0, None, partition=1), kafka_record(1, b"", partition=1))
    join.run(messages.stream(), runner)
    assert values(join.read()) == []

    eligible_payments = [
        payment_message(),
        payment_message(),
        encode_envelope("TRANSACTION", escaped_payload, nested=True),
        encode_envelope("TRANSACTION", escaped_payload),
        encode_envelope("TRANSACTION", escaped_payload).replace(rb"\\u", rb"\u"),
        payment_message().replace(b"done", _escape_first_char("done").encode()),
        payment_message("null"),
    ]
    other_messages = [
        payment_message(status="queued", country="done"),
        *[payment_message(status=status) for status in ("undone", "DONE", None)],
        *[
            payment_message(**{field: None})
            for field in ("operation_id", "currency_code")
        ],
        *[payment_message(account_number_from=sender) for sender in (-1, None)],
        payment_message().replace(b"fee", b"\xff"),
        rate_message(currency_code=None),
        rate_message().replace(b"CURRENCY", _escape_first_char("CURRENCY").encode()),
    ]
    messages.add(
        *[
            kafka_record(offset, value)
            for offset, value in enumerate(eligible_payments + other_messages)
        ]
    )
    join.run(messages.stream(), runner)
    converted = values(join.read(), "msg_offset", "amount_dollars")
    assert converted == [*[(offset, "5.00000000") for offset in range(6)], (6, None)]
