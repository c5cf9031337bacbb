"""DataFrame helpers for deduplicating, validating and filtering rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paytally.functions.ordering import SortKeys


class DuplicateKeyError(ValueError):
    """Raised when a table has multiple rows for a key that must be unique."""


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_computed(
    df: DataFrame, keep_cols: Sequence[str], computed_cols: dict[str, Column]
) -> DataFrame:
    """Select ``keep_cols`` and add ``computed_cols``, evaluating each only once per row.

    Predicate pushdown inlines projected expressions into the filter, which would reparse a
    record for each field the filter references. Spark does not push such a filter below a
    generator, so the columns are wrapped in one that yields exactly one row.
    """
    record = struct(*[column.alias(name) for name, column in computed_cols.items()])
    return df.select(*keep_cols, inline(array(record)))


def accepted(validated: DataFrame) -> DataFrame:
    """Return rows that passed validation, dropping the ``reason`` column."""
    return validated.where(col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return rows that have a rejection ``reason``."""
    return validated.where(col("reason").isNotNull())


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortKeys, **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with optional aggregates over all its rows.

    Using an aggregation instead of a window reduces rows before the shuffle, so key skew is
    safe. The remaining columns break ties, keeping the result deterministic across task
    retries. An aggregate replaces any column of the same name.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    sort_cols = {key for key in order_by if isinstance(key, str)}
    first_row = F.min(
        struct(*order_by, *[name for name in value_cols if name not in sort_cols])
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated = df.groupBy(*keys).agg(first_row.alias("first"), *agg_exprs)
    output_cols = dict.fromkeys([*df.columns, *aggregates])
    return aggregated.select(
        *[f"first.{name}" if name in value_cols else name for name in output_cols]
    )


def subtract_with_counts(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the multiset difference ``df - other`` as distinct rows with a ``copies`` count.

    ``exceptAll`` would expand the duplicates again, generating all copies of a row in one task.
    """
    return (
        df.withColumn("copies", lit(1))
        .unionByName(other.withColumn("copies", lit(-1)))
        .groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"))
        .where(col("copies") > 0)
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if any key occurs more than once."""
    duplicate = df.groupBy(*keys).count().where(col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(f"key stored more than once: {duplicate.asDict()}")
