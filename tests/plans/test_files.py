"""Tests for file ingestion. All malformed lines are synthetic."""

import gzip
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pytest

from paytally.operators.days import DayRange
from paytally.plans.files import (
    FailedFilesError,
    load_new_files,
    mark_as_loaded,
    run_hourly,
)
from tests.support.failures import failing_write
from tests.support.feeds import upload
from tests.support.records import payment_line, rate_line, uuid
from tests.support.results import values

OCTOBER = DayRange.of("2022-10-01", "2022-10-31")


def test_hourly_runs_load_new_files_without_recomputing_existing_days(
    bucket, warehouse
):
    upload(bucket, "batch_1.csv", payment_line(), payment_line(), "cut,line")
    upload(bucket, "currencies.csv", rate_line(), rate_line(time="2022-10-02"))
    upload(bucket, "notes.txt", "not loaded")
    upload(bucket, "empty_batch.csv")
    assert values(run_hourly(bucket, warehouse, OCTOBER)) == [
        ("batch_1.csv", "transactions", 2, 1, "2022-10-01", "2022-10-01"),
        ("currencies.csv", "currencies", 2, 0, "2022-10-01", "2022-10-02"),
        ("empty_batch.csv", "transactions", 0, 0, None, None),
        ("notes.txt", "ignored", 0, 0, None, None),
    ]

    upload(
        bucket, "batch_1.csv", payment_line(transaction_dt="2022-10-02", amount="500")
    )
    upload(
        bucket, "batch_2.csv", payment_line(), payment_line(transaction_dt="2022-10-02")
    )
    assert values(run_hourly(bucket, warehouse, OCTOBER), "file_name") == [
        "batch_2.csv"
    ]
    assert values(run_hourly(bucket, warehouse, OCTOBER)) == []

    mart_rows = values(warehouse.mart.read(), "date_update", "amount_total", "version")
    assert mart_rows == [("2022-10-01", "10.00", 1), ("2022-10-02", "5.00", 2)]
    assert warehouse.transactions.read().count() == 4
    rejected_lines = values(
        warehouse.rejected_lines.read(), "file_name", "line_text", "reason"
    )
    assert rejected_lines == [("batch_1.csv", "cut,line", "field_count")]


def test_loads_nothing_from_empty_bucket_or_files_marked_as_loaded(
    make, bucket, warehouse
):
    assert values(run_hourly(bucket, warehouse, OCTOBER)) == []
    upload(bucket, "batch_1.csv", payment_line())
    mark_as_loaded(make.rows("file_name string", ("batch_1.csv",)), warehouse)
    assert values(load_new_files(bucket, warehouse)) == []
    assert not warehouse.transactions.days()


def test_loads_backlog_in_numeric_order_and_keeps_first_rate(bucket, warehouse):
    upload(bucket, "currencies_10.csv", rate_line(div="1.00"))
    upload(bucket, "currencies_9.csv", *[rate_line(div="9.00")] * 4)
    load_new_files(bucket, warehouse, files_per_batch=1)
    assert values(warehouse.currencies.read(), "currency_code_div") == ["9.00"]
    rejected_rates = values(
        warehouse.refused_rates.read(), "file_name", "reason", "copies"
    )
    assert rejected_rates == [
        ("currencies_10.csv", "repeated_key", 1),
        ("currencies_9.csv", "repeated_key", 3),
    ]


@pytest.mark.parametrize("broken", ["transactions", "refused_rates", "loaded_files"])
def test_retry_completes_failed_load_without_duplicates(bucket, warehouse, broken):
    upload(bucket, "batch_2.csv", payment_line(amount="2"), "")
    upload(bucket, "currencies.csv", rate_line(div="1.00"), rate_line(div="9.00"))
    with failing_write(getattr(warehouse, broken)):
        load_new_files(bucket, warehouse)
    assert not warehouse.loaded_files.batches()

    upload(bucket, "batch_1.csv", payment_line(amount="1"))
    load_new_files(bucket, warehouse)
    assert values(warehouse.loaded_files.read(), "file_name") == list(bucket.contents())
    assert values(warehouse.transactions.read(), "amount") == ["1.00", "2.00"]
    assert values(warehouse.currencies.read(), "currency_code_div") == ["1.00"]
    assert values(warehouse.refused_rates.read(), "currency_code_div") == ["9.00"]
    assert values(warehouse.rejected_lines.read(), "line_text") == [""]


def test_loads_files_with_special_names_and_rejects_each_bom_line_once(
    bucket, warehouse
):
    names = [
        "batch_1.csv",
        "_batch_2.csv",
        ".batch_3.csv",
        "_late/batch_4.csv",
        "batch_12:00.csv",
    ]
    for name in names:
        upload(bucket, name, f"\N{BOM}{payment_line()}", payment_line())
    load_new_files(bucket, warehouse)
    assert values(warehouse.transactions.read(), "file_name") == sorted(names)
    assert values(warehouse.rejected_lines.read(), "reason") == ["bad_value"] * len(
        names
    )


def test_reports_corrupt_files_after_loading_valid_files(bucket, warehouse):
    lines = (payment_line(operation_id=uuid(i)) for i in range(9_000))
    compressed = gzip.compress("\n".join(lines).encode())
    Path(bucket.folder, "batch_1.csv.gz").write_bytes(b"not compressed")
    Path(bucket.folder, "_batch_2.csv.gz").write_bytes(compressed[:-2_000])
    upload(bucket, "batch_3.csv", payment_line())
    with pytest.raises(FailedFilesError) as exc_info:
        load_new_files(bucket, warehouse)
    failed_files = values(warehouse.failed_files.read(), "file_name", "reason")
    assert failed_files == sorted(exc_info.value.reasons.items())
    assert failed_files == [
        ("_batch_2.csv.gz", "unreadable"),
        ("batch_1.csv.gz", "unreadable"),
    ]
    assert values(warehouse.transactions.read(), "file_name") == ["batch_3.csv"]

    Path(bucket.folder, "batch_1.csv.gz").unlink()
    Path(bucket.folder, "_batch_2.csv.gz").write_bytes(compressed)
    report_df = load_new_files(bucket, warehouse)
    assert values(report_df, "file_name", "lines_accepted") == [
        ("_batch_2.csv.gz", 9_000)
    ]


@pytest.mark.parametrize(
    "broken, stored", [("rejected_lines", ["1.00"]), ("loaded_files", ["1.00", "2.00"])]
)
def test_file_deleted_and_reuploaded_after_failure_is_loaded_once(
    bucket, warehouse, broken, stored
):
    for number in "12":
        upload(bucket, f"batch_{number}.csv", payment_line(amount=number))
    with failing_write(getattr(warehouse, broken)):
        load_new_files(bucket, warehouse)
    Path(bucket.folder, "batch_2.csv").unlink()
    with suppress(FailedFilesError):
        load_new_files(bucket, warehouse)
    assert values(warehouse.transactions.read(), "amount") == stored

    upload(bucket, "batch_2.csv", payment_line(amount="2"))
    load_new_files(bucket, warehouse)
    assert values(warehouse.transactions.read(), "amount") == ["1.00", "2.00"]
