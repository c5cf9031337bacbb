"""Helpers for combining predicates and checking schema constraints."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, lit, when
from pyspark.sql.types import StructType

from paytally.schemas import max_length


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def first_matching_label(**conditions: Column) -> Column:
    """Return the keyword name of the first true condition, or null if none match."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()]
    )


def has_null_required_column(schema: StructType) -> Column:
    """Check whether any column declared non-nullable in the schema is null."""
    return any_of(col(field.name).isNull() for field in schema if not field.nullable)


def exceeds_max_length(schema: StructType) -> Column:
    """Check whether any string column exceeds the maximum length declared in the schema."""
    bounded_fields = [field for field in schema if max_length(field)]
    return any_of(length(field.name) > max_length(field) for field in bounded_fields)
