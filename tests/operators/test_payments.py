import pytest
from pyspark.sql.functions import col

from paytally.operators import joins, payments
from paytally.operators.sequences import with_position, with_previous
from paytally.queries import payments as queries
from tests.support.records import payment
from tests.support.results import assert_matches_sql, values


def at(time_of_day, **overrides):
    return payment(transaction_dt=f"2022-10-01 {time_of_day}", **overrides)


def test_late_arriving_older_event_does_not_override_current_status(make):
    df = make.transactions(
        at("12:00"), at("11:00", status="queued", loaded_at="2022-10-09")
    )
    current_df = payments.current_status(payments.select_status_entries(df))
    assert values(current_df, "status", "first_dt") == [("done", "2022-10-01 11:00:00")]


def test_settled_payments_exclude_duplicates_and_reversals(make):
    df = make.transactions(
        at("12:00", operation_id="corrected"),
        at("12:00", operation_id="corrected", amount="11", loaded_at="2022-10-02"),
        at("12:00", operation_id="reversed"),
        at("13:00", operation_id="reversed", status="reversed"),
    )
    settled_df = payments.get_settled_payments(df)
    assert values(settled_df, "operation_id", "amount") == [("corrected", "11.00")]


def test_transitions_break_timestamp_ties_by_descending_status(make):
    tied_rows = [
        at("12:00", status=status) for status in ("processing", "queued", "queued")
    ]
    transitions_df = payments.get_status_transitions(
        make.transactions(at("12:00:01.5"), *tied_rows)
    )
    assert values(transitions_df) == [
        ("processing", "done", 1_500),
        ("queued", "processing", 0),
    ]


def test_detects_double_charge_with_different_id_within_one_minute(make):
    df = make.transactions(
        payment(operation_id="a", transaction_dt="2022-09-30 23:59:30"),
        at("00:00:10", operation_id="a"),
        at("00:00:30", operation_id="b"),
        at("00:00:40", operation_id="other amount", amount="11"),
        at("00:01:30.001", operation_id="too late"),
    )
    double_charges_df = payments.find_double_charges(df)
    assert values(
        double_charges_df, "operation_id", "previous_operation_id", "previous_dt"
    ) == [("b", "a", "2022-09-30 23:59:30")]


@pytest.fixture
def many_ranges(configure):
    configure("spark.sql.adaptive.enabled", "false")


@pytest.mark.parametrize("name", ["status_transitions", "repeated_payments"])
def test_hot_keys_are_split_without_changing_results(
    spark, odd_tables, many_ranges, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 2)
    result_df = getattr(queries, name)(spark, odd_tables)
    assert_matches_sql(result_df, getattr(queries, f"{name.upper()}_SQL"), odd_tables)


def test_finds_previous_row_across_range_partitions(spark, many_ranges):
    df = spark.range(200).withColumn("key", col("id") >= 150)
    lagged_df = with_previous(df, ["key"], ["id"], split_keys=True)
    expected = [(i, None if i in (0, 150) else i - 1) for i in range(200)]
    assert values(lagged_df, "id", col("previous.id").alias("before")) == expected


def test_positions_are_consecutive_across_range_partitions(spark, many_ranges):
    numbered_df = with_position(spark.range(0, 600, 3), ["id"], "position")
    assert values(numbered_df) == [(3 * i, i + 1) for i in range(200)]
