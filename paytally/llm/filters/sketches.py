"""Mergeable quantile sketches of non-negative numbers, stored as rows of bucket counts.

Buckets grow geometrically, so a quantile's relative error is at most ``RELATIVE_ACCURACY`` (Masson,
Rim and Lee, "DDSketch", 2019). Sketches are merged by summing counts, so unlike with sampling-based
sketches, the result does not depend on partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ACCURACY = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)
# Values at or below this threshold go into bucket 0, which represents zero.
_MIN_VALUE = 1e-6


def sketch(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the ``count`` per key and ``bucket``. Rows are partially aggregated map-side."""
    scaled = greatest(col(value_column) / _MIN_VALUE, lit(1.0))
    return df.groupBy(
        *keys, ceil(log(scaled) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    ).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple runs into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the total ``count`` and one named column per quantile for each key."""
    # Window partitions stay small: a key has at most a few thousand buckets, regardless of row count.
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bucket")) / F.sum("count").over(
        key_window
    )
    bucket_center = (
        _MIN_VALUE
        * F.pow(_BUCKET_GROWTH_FACTOR, "bucket")
        * 2
        / (1 + _BUCKET_GROWTH_FACTOR)
    )
    value = when(col("bucket") > 0, bucket_center).otherwise(0.0)
    quantile_exprs = [
        F.min(when(col("share") >= q, value)).alias(name)
        for name, q in probabilities.items()
    ]
    with_cdf = sketches.withColumn("share", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_exprs)
