"""Join helpers that handle data skew.

A side is broadcast only after its size has been checked against the session's
``spark.sql.autoBroadcastJoinThreshold``. Larger inputs use a shuffle join with hot keys salted.
"""

import operator
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from paytally.functions.conditions import all_of
from paytally.storage.shared import cached, checkpoint_reliably

# A key with more rows than this is hot and is divided into splits of about this size.
ROWS_PER_SHARE = 200_000

# Salts are hash-partitioned, so some collide in one task. Several salts per split balance the load.
_SALTS_PER_SHARE = 4

# Caps the broadcast list of hot keys. Any key past the cap has under 1/100,000 of the rows and
# is joined unsalted.
_MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_SHARE = 50
_BYTES_PER_VALUE = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StructType():
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                lit(0),
            )
        case StringType() | BinaryType():
            return _BYTES_PER_VALUE + zeroifnull(octet_length(value))
        case ArrayType():
            sizes = transform(
                value, lambda element: _estimate_bytes(element, kind.elementType)
            )
            total = aggregate(sizes, lit(0).cast("long"), lambda acc, size: acc + size)
            return _BYTES_PER_VALUE + zeroifnull(total)
    return lit(_BYTES_PER_VALUE)


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the rows and check whether their estimated size is within the broadcast threshold.

    Map columns are not supported.
    """
    threshold = _get_broadcast_threshold(rows.sparkSession)
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return (
        threshold > 0 and (rows.select(F.sum(row_bytes)).first()[0] or 0) <= threshold
    )


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys, with the number of splits each one needs in ``shares``.

    The estimate comes from a sample. It affects only partitioning, never the results.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SHARE / ROWS_PER_SHARE)
    num_splits = ceil(col("count") / (fraction * ROWS_PER_SHARE))
    max_splits = lit(4 * get_shuffle_partitions(rows.sparkSession))
    counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = counts.filter(num_splits > 1).orderBy(desc("count")).limit(_MAX_HOT_KEYS)
    return hot_keys.select(*keys, least(num_splits, max_splits).alias("shares"))


def has_skewed_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any key has too many rows for a single task."""
    return not find_skewed_keys(rows, keys).isEmpty()


def _join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    conditions: Sequence[Column] = (),
    equal: Callable[[Column, Column], Column] = operator.eq,
) -> DataFrame:
    aliases = {key: f"other_{key}" for key in keys}
    key_matches = [equal(col(key), col(alias)) for key, alias in aliases.items()]
    joined = rows.join(
        other.withColumnsRenamed(aliases), all_of([*key_matches, *conditions]), how
    )
    return joined.drop(*aliases.values())


def join_null_safe(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    never_null: bool = False,
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns of the left side.

    Null-safe equality makes Spark shuffle even a side already partitioned by the keys. If either
    side has no null keys, set ``never_null`` to get the same result without that shuffle.
    """
    return _join(
        rows, other, keys, how, equal=operator.eq if never_null else equal_null
    )


class _Salting:
    """Distributes each hot key's rows across salts and replicates lookup rows for every salt."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        hot_keys = checkpoint_reliably(find_skewed_keys(rows, keys))
        self._hot = None if hot_keys.isEmpty() else hot_keys
        self.join_keys = self._keys if self._hot is None else [*keys, "salt"]
        # Use a hash rather than a random number so salts are deterministic across task retries.
        # Identical rows therefore share a salt; adaptive query execution splits those partitions.
        self.rows = self._salted(rows, pmod(xxhash64(*rows.columns), "salts"))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return rows
        return (
            join_null_safe(rows, broadcast(self._hot), self._keys, "left")
            .withColumn("salts", coalesce(col("shares") * _SALTS_PER_SHARE, lit(1)))
            .withColumn("salt", salt)
            .drop("shares", "salts")
        )

    def join(
        self,
        salted_rows: DataFrame,
        lookup: DataFrame,
        how: str,
        conditions: Sequence[Column] = (),
    ) -> DataFrame:
        replicated = self._salted(lookup, explode(sequence(lit(0), col("salts") - 1)))
        return _join(salted_rows, replicated, self.join_keys, how, conditions).drop(
            "salt"
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has few rows per key.

    ``how`` is inner, left, left_semi or left_anti. ``conditions`` holds join predicates applied in
    addition to key equality.
    """
    if fits_broadcast(lookup):
        return _join(rows, broadcast(lookup), keys, how, conditions)
    salting = _Salting(rows, keys)
    return salting.join(salting.rows, lookup, how, conditions)


@contextmanager
def repeated_join(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins the same rows to successive lookup tables.

    The rows are salted, partitioned and sorted once, so each join shuffles only its lookup.
    """
    salting = _Salting(rows, keys)
    partitioned = salting.rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *salting.join_keys
    )
    with cached(partitioned.sortWithinPartitions(*salting.join_keys)) as prepared:
        yield lambda lookup: salting.join(prepared, lookup, "inner")


def semi_join(
    stored: DataFrame, keys: DataFrame, never_null: bool = False
) -> DataFrame:
    """Return the stored rows that match one of the given keys, using null-safe equality.

    If the keys can be broadcast, the stored rows are filtered during the scan without a shuffle.
    """
    lookup_keys = broadcast(keys) if fits_broadcast(keys) else keys
    return join_null_safe(stored, lookup_keys, keys.columns, "left_semi", never_null)


def anti_join(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], never_null: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``stored``. Expects one row per key.

    ``stored`` is pre-filtered with ``semi_join``. With ``never_null``, rows already partitioned by
    the keys keep their partitioning.
    """
    existing_keys = semi_join(stored.select(*keys), rows.select(*keys), never_null)
    return join_null_safe(rows, existing_keys.distinct(), keys, "left_anti", never_null)
