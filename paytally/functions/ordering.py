"""Sort keys for aggregates such as ``min``, which compare structs and take no sort order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

from paytally.functions.times import epoch

# Column names or expressions in order of precedence, all sorted ascending.
SortKeys = Sequence[Column | str]


def nulls_last(*columns: str) -> SortKeys:
    """Return sort keys that order each column ascending with nulls last."""
    return [key for column in columns for key in (col(column).isNull(), column)]


def latest_first(time: str) -> Column:
    """Return a sort key that orders timestamps descending."""
    return epoch() - col(time)
