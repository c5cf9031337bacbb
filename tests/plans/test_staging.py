"""Tests for staging table jobs. All malformed lines and messages are synthetic."""

from unittest.mock import patch

import pytest

from paytally.plans import staging
from paytally.plans.rates import merge_rate_lines
from paytally.plans.statuses import status_table, upsert_statuses
from paytally.storage.tables import Table
from tests.support.records import (
    payment,
    payment_line,
    payment_message,
    rate,
    rate_line,
    uuid,
)
from tests.support.results import get_physical_operators, values

THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


def test_initialization_truncates_timestamps_rejects_invalid_rows_and_is_idempotent(
    make, warehouse
):
    microsecond_row = payment(transaction_dt="2022-10-01 12:00:00.123999")
    df = make.transactions(
        microsecond_row, payment(transaction_dt=None), payment(status="x" * 33)
    )
    for _ in range(2):
        staging.initialize_staging(df, make.rates(rate(), rate("EURO")), warehouse)
    truncated = "2022-10-01 12:00:00.123000"
    midnight = "2022-10-01 00:00:00"
    assert values(staging.summarize_staging(warehouse)) == [
        ("currencies", "2022-10-01", 1, 1, midnight, midnight),
        ("transactions", None, 0, 1, None, None),
        ("transactions", "2022-10-01", 1, 1, truncated, truncated),
    ]


def test_merge_feeds_inserts_only_new_keys_and_prefers_files(make, warehouse):
    warehouse.transactions.append(
        make.transactions(payment(operation_id=uuid(1).upper())), "old"
    )
    file_lines = [payment_line(operation_id=uuid(i).upper()) for i in (1, 2)]
    topic_messages = [
        payment_message("1.00", operation_id=uuid(i)) for i in (1, 2, 3, 3)
    ]
    feeds = make.lines("batch.csv", *file_lines, "cut"), make.messages(
        *topic_messages, b"cut"
    )

    inserted = values(
        staging.merge_feeds(*feeds, warehouse), "operation_id", "amount", "feed"
    )
    assert inserted == [(uuid(2), "10.00", "files"), (uuid(3), "1.00", "topic")]
    assert values(staging.merge_feeds(*feeds, warehouse)) == []
    assert values(warehouse.rejected_lines.read(), "line_text") == ["cut"]
    assert values(warehouse.rejected_messages.read(), "msg_value") == [b"cut"]


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_merge_feeds_handles_null_and_duplicate_keys(
    make, warehouse, configure, threshold
):
    configure(THRESHOLD, threshold)
    null_key_rows = [
        payment(operation_id=None),
        payment(operation_id=uuid(2), transaction_dt=None),
    ]
    duplicate_rows = [payment(), payment(), payment(operation_id=uuid().upper())]
    warehouse.transactions.append(
        make.transactions(*null_key_rows, *duplicate_rows), "old"
    )
    file_lines = [
        payment_line(operation_id=op_id) for op_id in ("", uuid(1), uuid(2), uuid(2))
    ]
    topic_messages = [
        payment_message(operation_id=op_id) for op_id in (None, "", uuid(1), uuid(2))
    ]
    null_timestamp_message = payment_message(operation_id=uuid(2), transaction_dt=None)
    feeds = make.lines("batch.csv", *file_lines, "", None), make.messages(
        *topic_messages, null_timestamp_message, None
    )

    inserted = values(staging.merge_feeds(*feeds, warehouse), "operation_id", "feed")
    assert inserted == [("", "topic"), (uuid(2), "files")]
    assert warehouse.transactions.read().count() == 7
    assert warehouse.rejected_lines.read().count() == 3
    assert values(warehouse.rejected_messages.read(), "msg_offset") == [0, 4, 5]


def _get_merge_operators(make, warehouse):
    warehouse.transactions.append(make.transactions(payment()), "old")
    feeds = make.lines("batch.csv", payment_line()), make.messages(payment_message())
    operators_by_path = {}
    original_append = Table.append

    def spy_append(table, df, batch):
        operators_by_path[table.path] = get_physical_operators(df)
        original_append(table, df, batch)

    with patch.object(Table, "append", spy_append):
        staging.merge_feeds(*feeds, warehouse)
    return operators_by_path[warehouse.transactions.path]


def test_large_feeds_merge_with_staged_keys_in_one_shuffle(make, warehouse, configure):
    configure(THRESHOLD, "-1")
    operators = _get_merge_operators(make, warehouse)
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_small_feeds_filter_staged_keys_with_broadcast_join_before_shuffle(
    make, warehouse
):
    operators = _get_merge_operators(make, warehouse)
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")


def test_deduplication_accounts_for_every_row(make, warehouse):
    corrected_row = payment(amount="11.00", loaded_at="2022-10-02")
    null_key_row = payment(operation_id=None, amount="1.00")
    unique_row = payment(operation_id=uuid(2))
    df = make.transactions(
        payment(), payment(), corrected_row, corrected_row, null_key_row, unique_row
    )
    staging.deduplicate(df, warehouse)
    deduplicated_table = staging.deduplicated_transactions_table(warehouse)
    removed_table = staging.removed_transactions_table(warehouse)
    assert values(deduplicated_table.read(), "amount", "copies") == [
        ("10.00", 1),
        ("11.00", 4),
    ]
    assert values(removed_table.read(), "amount", "copies", "reason") == [
        ("1.00", 1, "missing_key"),
        ("10.00", 2, "repeated_key"),
        ("11.00", 1, "repeated_key"),
    ]

    staging.deduplicate(deduplicated_table.read(), warehouse)
    assert (
        values(deduplicated_table.read(), "amount") == ["10.00", "11.00"]
        and values(removed_table.read()) == []
    )


def test_rate_merge_does_not_overwrite_existing_rates(make, warehouse):
    warehouse.currencies.append(
        make.rates(rate("410", div=None), rate("415", div=None)), "old"
    )
    lines_df = make.lines(
        "currencies.csv", rate_line("410", div=""), rate_line(), rate_line("430")
    )
    for outcome in ("inserted", "kept"):
        merged_df = merge_rate_lines(lines_df, warehouse)
        assert values(merged_df, "currency_code", "currency_code_div", "outcome") == [
            ("410", None, "kept"),
            ("415", None, "conflict"),
            ("430", "2.00", outcome),
        ]


def test_upsert_of_late_initial_status_updates_first_dt_and_is_idempotent(
    make, warehouse
):
    upsert_statuses(make.transactions(payment(transaction_dt="2022-10-02")), warehouse)
    late_row = payment(
        status="queued", transaction_dt="2022-10-01", loaded_at="2022-10-09"
    )
    for _ in range(2):
        upsert_statuses(make.transactions(late_row), warehouse)
        current_statuses = values(status_table(warehouse).read(), "status", "first_dt")
        assert current_statuses == [("done", "2022-10-01 00:00:00")]
