from paytally.plans.files import load_new_files
from paytally.streaming.mart import close_days, keep_mart_current, late_rows_table
from tests.support.failures import inject_partition_write_failure, failing_write
from tests.support.feeds import upload
from tests.support.records import payment, payment_line, rate, rate_line
from tests.support.results import values

METRIC_COLUMNS = [
    "date_update",
    "amount_total",
    "cnt_transactions",
    "cnt_accounts_make_transactions",
]
RATES = [rate(), rate(time="2022-10-02")]


def test_streaming_mart_includes_late_rows_and_is_idempotent_on_replay(
    make, loads, warehouse, runner
):
    def run():
        keep_mart_current(
            loads.stream(), lambda _: make.rates(*RATES), warehouse, runner
        )

    loads.add(payment(), payment(transaction_dt="2022-10-02"))
    with failing_write(warehouse.mart, "replace"):
        run()
    loads.add(payment(loaded_at="2023-01-01"), payment(account_number_to=3))
    run()
    assert values(warehouse.mart.read(), *METRIC_COLUMNS, "version") == [
        ("2022-10-01", "15.00", 3, 2, 2),
        ("2022-10-02", "5.00", 1, 1, 1),
    ]


def test_day_closes_after_deadline_and_late_rows_are_stored_separately(
    make, loads, warehouse, runner
):
    def run():
        close_days(loads.stream(), lambda _: make.rates(*RATES), warehouse, runner)

    deadline = "2022-10-03 00:00"
    loads.add(
        payment(), payment(loaded_at=deadline), payment(transaction_dt="2022-10-02")
    )
    run()
    assert not warehouse.mart.days()

    loads.add(payment(status="queued", loaded_at="2022-10-03 00:00:00.001"))
    with failing_write(warehouse.mart, "replace"):
        run()
    loads.add(payment(amount="7.00", loaded_at="2022-10-03 01:00"))
    run()
    assert values(warehouse.mart.read(), *METRIC_COLUMNS, "version") == [
        ("2022-10-01", "10.00", 2, 1, 1)
    ]
    assert values(late_rows_table(warehouse).read(), "amount_dollars") == ["3.50000000"]


def test_days_stay_open_while_staging_batch_is_partially_written(
    make, warehouse, runner
):
    def append_and_run(batch_id, df):
        warehouse.transactions.append(df, batch_id)
        close_days(
            warehouse.transactions.stream(),
            warehouse.currencies.read,
            warehouse,
            runner,
        )

    warehouse.currencies.append(make.rates(*RATES), "rates")
    append_and_run("one", make.transactions(payment()))
    past_deadline = payment(transaction_dt="2022-10-02", loaded_at="2022-10-03 01:00")
    interrupted_df = make.transactions(payment(), payment(transaction_dt="2022-10-02"))
    with inject_partition_write_failure("2022-10-01"):
        warehouse.transactions.append(interrupted_df, "two")
    append_and_run("three", make.transactions(past_deadline))
    assert not warehouse.mart.days()

    append_and_run("two", interrupted_df)
    assert values(warehouse.mart.read(), *METRIC_COLUMNS) == [
        ("2022-10-01", "10.00", 2, 1)
    ]
    assert values(late_rows_table(warehouse).read()) == []


def test_payments_are_not_streamed_before_rates_from_same_load(
    bucket, warehouse, runner
):
    def run():
        staged_stream = warehouse.transactions.stream()
        keep_mart_current(staged_stream, warehouse.currencies.read, warehouse, runner)

    upload(bucket, "batch.csv", payment_line())
    upload(bucket, "currencies.csv", rate_line())
    with failing_write(warehouse.currencies):
        load_new_files(bucket, warehouse)
    run()
    load_new_files(bucket, warehouse)
    run()
    assert values(warehouse.mart.read(), *METRIC_COLUMNS) == [
        ("2022-10-01", "5.00", 1, 1)
    ]
