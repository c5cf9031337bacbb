"""Helpers for running this package's NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType
from pyspark.sql.udf import UserDefinedFunction

import paytally
from paytally.storage.folders import Folder
from paytally.storage.shared import new_scratch_path

# Bytes of text a task processes at a time. Working memory is tens of times larger.
SLICE_BYTES = 2 << 20

# Maps output column names to any values accepted by ``pyarrow.array``.
ColumnBatch = dict[str, object]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    root = Path(paytally.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
        for module in sorted(root.rglob("*.py")):
            zip_file.write(module, module.relative_to(root.parent))
    folder = Folder(spark, new_scratch_path(spark, "code"))
    name = f"paytally-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path_of(name))
    _contexts_with_package.add(spark.sparkContext)


def utf8_bytes(column_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column_name).cast("binary"), lit(b""))


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts or lists into slices of about ``target_size`` bytes or elements, plus their first row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // target_size)) + 1
    return (
        slice(*bounds)
        for bounds in pairwise(sorted({0, *split_points.tolist(), len(values)}))
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_list_views(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Iterate over numeric lists as NumPy views, treating null lists as empty."""
    values = lists.flatten().to_numpy()
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return (values[start:stop] for start, stop in pairwise(offsets.tolist()))


def array_udf(
    spark: SparkSession, func: Callable[..., Iterable], return_type: str
) -> UserDefinedFunction:
    """Create a UDF from a function that takes Arrow arrays and returns one value per row."""
    ship_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(func(*columns)), arrow_type)

    return arrow_udf(apply, spark_type)


def text_udf(
    spark: SparkSession, func: Callable[..., Iterable], return_type: str
) -> UserDefinedFunction:
    """Create an ``array_udf`` whose first column is ``utf8_bytes``; ``func`` receives slices as lists."""

    def apply_in_slices(*columns: pa.Array) -> Iterator:
        for row_slice in iter_slices(columns[0]):
            yield from func(*[column[row_slice].to_pylist() for column in columns])

    # Marked nondeterministic only to stop Spark from duplicating the call in each filter on its result.
    return array_udf(spark, apply_in_slices, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply a function to the Arrow batches of each partition."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, arrow_schema).to_batches()
        # Release memory for other workers, since this one may now stay idle for a long time.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], ColumnBatch], schema: str
) -> DataFrame:
    """Apply a function to each group of rows. The caller must keep the groups small."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def column_type_ddl(df: DataFrame, column_name: str) -> str:
    """Return a column's type as DDL, for declaring a passthrough column in an output schema."""
    return df.select(column_name).schema[0].dataType.simpleString()
