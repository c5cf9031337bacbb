"""Strict parsers for string columns. Each returns null for malformed input.

Spark's casts accept whitespace, exponents, time zones and partial dates, so a regex validates the
format and the cast only checks the range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring, when
from pyspark.sql.types import DecimalType

_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_INTEGER = r"-?[0-9]+"
_FRACTION = r"(?:\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}" + _FRACTION

# Timestamp formats for the file and message feeds.
FILE_TIMESTAMP_PATTERN = f"{_DATE}(?: {_TIME_OF_DAY})?"
MESSAGE_TIMESTAMP_PATTERN = f"{_DATE}[T ]{_TIME_OF_DAY}"

_LENGTH_WITH_MILLIS = len("YYYY-MM-DD HH:MM:SS.mmm")


def _match_or_null(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_uuid(text: Column) -> Column:
    """Validate a UUID case-insensitively and return it unchanged."""
    return _match_or_null(text, _UUID)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return _match_or_null(text, _INTEGER).try_cast("long")


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse digits with an optional minus sign and fraction; null on overflow after rounding."""
    return _match_or_null(text, _INTEGER + _FRACTION).try_cast(decimal_type)


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in 'YYYY-MM-DD' format."""
    return _match_or_null(text, _DATE).try_cast("date")


def parse_time(text: Column, pattern: str) -> Column:
    """Parse a valid timestamp matching the regex ``pattern``, truncated to milliseconds."""
    return substring(_match_or_null(text, pattern), 1, _LENGTH_WITH_MILLIS).try_cast(
        "timestamp_ntz"
    )
