"""Intermediate tables and the keys used to join their rows back to documents."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, struct, xxhash64

from paytally.storage.shared import scratch_tables

SaveFn = Callable[[DataFrame], DataFrame]

_SAVE_CONF = {
    # Once a table is written, its shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def scratch(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that materializes DataFrames in the shared folder until the context exits."""
    original_conf = {key: spark.conf.get(key) for key in _SAVE_CONF}
    for key, value in _SAVE_CONF.items():
        spark.conf.set(key, value)
    try:
        with scratch_tables(spark) as save:
            yield save
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def document_key() -> Column:
    """Return a document join key that handles null and duplicate ids.

    The key is deterministic across task attempts, and rows share one only if both id and text
    match. Keys sort by ``doc_id``, nulls last. Duplicate texts with different ids are distributed
    across partitions.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"spare_{uuid.uuid4().hex}"


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*columns), 1 << 53) / (1 << 53)
