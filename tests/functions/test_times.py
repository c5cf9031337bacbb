from datetime import datetime

from pyspark.sql.functions import col

from paytally.functions import times
from tests.support.results import collect_in_order

# DST starts on this date in the session time zone, skipping from 02:00 to 03:00.
DST_GAP_TIMESTAMP = "2022-03-13 02:30:00"


def test_timestamp_truncation_rounds_down(make):
    df = make.rows(
        "t timestamp_ntz",
        (f"{DST_GAP_TIMESTAMP}.123999",),
        ("1969-12-31 23:59:59.9999",),
    )
    assert collect_in_order(
        df, times.truncate_to_millis("t"), times.hour_start("t")
    ) == [
        (f"{DST_GAP_TIMESTAMP}.123000", "2022-03-13 02:00:00"),
        ("1969-12-31 23:59:59.999000", "1969-12-31 23:00:00"),
    ]


def test_weeks_start_on_monday_and_months_on_the_first(make):
    df = make.rows("t timestamp_ntz", ("2022-10-02 23:59:59.999",), ("2022-10-03",))
    assert collect_in_order(
        df, times.day_of("t"), times.week_start("t"), times.month_start("t")
    ) == [
        ("2022-10-02", "2022-09-26", "2022-10-01"),
        ("2022-10-03", "2022-10-03", "2022-10-01"),
    ]


def test_comparisons_and_durations_ignore_dst(make):
    df = make.rows(
        "t timestamp_ntz, u timestamp_ntz",
        (DST_GAP_TIMESTAMP, "2022-03-13 03:30:00.0009"),
    )
    is_before_3am = times.is_before("t", datetime(2022, 3, 13, 3))
    duration = times.duration_millis(col("u") - col("t"))
    assert collect_in_order(df, is_before_3am, duration) == [(True, 3_600_000)]
