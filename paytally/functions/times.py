"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) columns.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving gap. These expressions avoid that shift.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    hour,
    inline,
    lit,
    make_dt_interval,
    pmod,
    struct,
    trunc,
    unix_micros,
    when,
)


def epoch() -> Column:
    """Return the Unix epoch as a timezone-naive timestamp."""
    return lit("1970-01-01").cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    """Return the calendar date without time zone conversion."""
    return col(timestamp_col).cast("date")


def week_start(timestamp_col: str) -> Column:
    """Return the first day of the week (Monday)."""
    return trunc(day_of(timestamp_col), "week")


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(timestamp_col), "month")


def day_start(day: Column) -> Column:
    """Convert a date to a timestamp at midnight."""
    return day.cast("timestamp_ntz")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(day_of(timestamp_col)) + make_dt_interval(
        hours=hour(timestamp_col)
    )


def truncate_to_millis(timestamp_col: str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    # Time zone offsets are whole seconds, so the remainder is the same in every session time zone.
    remainder_micros = pmod(unix_micros(col(timestamp_col).cast("timestamp")), 1000)
    truncated = col(timestamp_col) - expr("INTERVAL 1 MICROSECOND") * remainder_micros
    return when(remainder_micros == 0, col(timestamp_col)).otherwise(truncated)


def is_before(timestamp_col: str, cutoff: datetime) -> Column:
    """Check whether a timestamp is earlier than a timezone-naive cutoff."""
    return col(timestamp_col) < lit(cutoff.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to a day-time interval literal."""
    return make_dt_interval(secs=lit(duration.total_seconds()))


def duration_millis(duration: Column) -> Column:
    """Convert a day-time interval to milliseconds, truncating any fraction."""
    return (duration.cast("decimal(20,6)") * 1000).cast("long")


def explode_periods(**period_starts: Column) -> Column:
    """Explode each row into one (period_type, period_start) row per keyword argument."""
    periods = [
        struct(lit(name).alias("period_type"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    return inline(array(*periods))
