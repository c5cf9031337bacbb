from paytally.streaming import monitors
from tests.support.failures import failing_write
from tests.support.records import payment, payment_message, rate_message, kafka_record
from tests.support.results import values


def test_late_message_is_counted_once_in_its_event_time_window(
    spark, messages, warehouse, runner
):
    table = monitors.hourly_volume_table(warehouse)
    night_message = payment_message(
        transaction_dt="2022-03-13T02:59:59.999", status=None
    )
    messages.add(
        kafka_record(0, night_message), kafka_record(1, payment_message("null"))
    )
    with failing_write(table, "replace"):
        monitors.track_hourly_volume(messages.stream(), warehouse, runner)

    messages.add(
        kafka_record(2, night_message),
        kafka_record(3, payment_message(account_number_from=-1)),
    )
    monitors.track_hourly_volume(messages.stream(), warehouse, runner)
    assert values(table.read(), *table.schema.names) == [
        ("2022-03-13 02:00:00", "415", None, 2, "20.00"),
        ("2022-10-01 12:00:00", "415", "done", 1, None),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_only_newer_positive_rate_updates_current_rate(messages, warehouse, runner):
    second_day = "2022-10-02T00:00:00"
    third_day = "2022-10-03T00:00:00"
    batches = [
        [
            rate_message("2.00", date_update=second_day),
            rate_message("5.00", currency_code="430"),
        ],
        [
            rate_message("1.00"),
            rate_message("1.50", date_update=second_day),
            rate_message("0.004", date_update=third_day),
            rate_message("6.00", currency_code="430", date_update=third_day),
        ],
    ]
    for partition, rates in enumerate(batches):
        messages.add(
            *[
                kafka_record(offset, value, partition)
                for offset, value in enumerate(rates)
            ]
        )
        monitors.track_current_rates(messages.stream(), warehouse, runner)
    current_rates = values(
        monitors.current_rates_table(warehouse).read(),
        "currency_code",
        "currency_code_div",
    )
    assert current_rates == [("415", "2.00"), ("430", "6.00")]


def test_terminal_status_permanently_removes_open_payment(loads, warehouse, runner):
    def load_and_get_open_payments(**statuses):
        loads.add(
            *[
                payment(operation_id=op_id, status=status)
                for op_id, status in statuses.items()
            ]
        )
        monitors.track_open_payments(loads.stream(), warehouse, runner)
        return values(
            monitors.open_payments_table(warehouse).read(), "operation_id", "stage"
        )

    assert load_and_get_open_payments(a="queued", b="queued", c="Done") == [
        ("a", "queued"),
        ("b", "queued"),
    ]
    assert load_and_get_open_payments(a="processing", b="declined", c="queued") == [
        ("a", "processing")
    ]
    assert load_and_get_open_payments(a="done", b="queued") == []
