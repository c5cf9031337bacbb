"""Helpers for ``day``, the partition column and a join key between payments and rates."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from paytally.functions.times import day_of

DAY = "day"


def with_day(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add ``day``, the calendar date of a timestamp column.

    Stored tables already have this column. It is left unchanged so that filtering on it prunes
    partitions on both sides of a join.
    """
    return df if DAY in df.columns else df.withColumn(DAY, day_of(timestamp_col))


def collect_distinct_days(df: DataFrame, timestamp_col: str) -> set[date]:
    """Collect the distinct days of a timestamp column. One row per day keeps the result small."""
    days = with_day(df, timestamp_col).select(DAY).dropna().distinct()
    return {day for (day,) in days.collect()}


def is_in_days(day: str, days: Iterable[date]) -> Column:
    """Return a predicate that checks whether a date column is in ``days``."""
    # Use SQL literals, because pre-Gregorian date objects do not reach the JVM intact.
    if not (dates := [f"DATE '{value}'" for value in sorted(days)]):
        return lit(False)
    # The range is redundant with the IN list, but only the range is pushed down as timestamp bounds.
    return expr(
        f"{day} >= {dates[0]} AND {day} <= {dates[-1]} AND {day} IN ({', '.join(dates)})"
    )


def filter_by_days(
    df: DataFrame, timestamp_col: str, days: Iterable[date]
) -> DataFrame:
    """Filter rows to the given days, adding ``day`` if it is missing."""
    return with_day(df, timestamp_col).filter(is_in_days(DAY, days))


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"the last day {self.last} precedes the first day {self.first}"
            )

    @classmethod
    def of(cls, first: date | str, last: date | str | None = None) -> "DayRange":
        """Create a range from dates or ISO strings. ``last`` defaults to ``first``."""
        return cls(
            date.fromisoformat(str(first)), date.fromisoformat(str(last or first))
        )

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= self.last

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.first.toordinal(), self.last.toordinal() + 1)
        )

    def covers_day(self) -> Column:
        """Return a predicate that checks whether a row's ``day`` is in the range."""
        return col(DAY).between(self.first, self.last)
