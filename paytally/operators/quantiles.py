"""Distributed quantiles for groups too large to process in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    percentile_approx,
    shiftright,
    sort_array,
    when,
)
from pyspark.sql.types import DecimalType

from paytally.functions.conditions import any_of
from paytally.operators.joins import join_lookup
from paytally.storage.shared import checkpoint_reliably

_BAND_BITS = 16

# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2_000

# Decimals with up to this many digits round-trip through a double without precision loss.
_DOUBLE_DIGITS = 15


def exact_median(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the lower ``median`` per group from the ``count`` of each distinct integer value.

    The first pass finds the bucket of 65,536 values that contains the median. The second
    searches only that bucket.
    """
    bucketed = counts.withColumn("band", shiftright(value_col, _BAND_BITS))
    group_window = Window.partitionBy(*keys)
    median_rank = shiftright(F.sum("count").over(group_window) + 1, 1)
    preceding_count = F.sum("count").over(group_window.orderBy("band")) - col("count")
    median_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank_in_band", median_rank - preceding_count)
        .filter(col("rank_in_band").between(1, col("count")))
        .drop("count")
    )
    return (
        bucketed.join(median_buckets, [*keys, "band"])
        .withColumn("rank", F.sum("count").over(group_window.orderBy(value_col)))
        .filter(col("rank") >= col("rank_in_band"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias("median"))
    )


def _refine_quantile(
    value: Column, initial_estimate: Column, quantile: float, precision_limit: int
) -> Column:
    # Residuals near the initial estimate fit in a double without precision loss. If the sketch
    # returns a more distant value, clamp it to the outermost nearby value, which lies between
    # two valid estimates and is therefore also within the error bound.
    residual = value - initial_estimate
    estimate = F.min(initial_estimate) + percentile_approx(
        residual, quantile, _SKETCH_ACCURACY
    )
    nearby_value = when(F.abs(residual) < precision_limit, value)
    return least(greatest(estimate, F.min(nearby_value)), F.max(nearby_value))


def decimal_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``row_count`` and approximate quantiles per group, each an exact value from the group.

    ``quantiles`` maps output names to probabilities, in ascending order. The first pass builds
    mergeable sketches of doubles. Only groups with a quantile that exceeds double precision
    need a second pass.
    """
    decimal_type = df.schema[value_col].dataType
    widened_type = DecimalType(decimal_type.precision + 1, decimal_type.scale)
    precision_limit = 10 ** (_DOUBLE_DIGITS - decimal_type.scale)
    df = df.select(*keys, value_col).dropna(subset=[value_col])

    def build_agg_exprs(values: Column) -> list[Column]:
        quantile_cols = [
            values[i].cast(widened_type).alias(name) for i, name in enumerate(quantiles)
        ]
        return [count("*").alias("row_count"), *quantile_cols]

    as_double = col(value_col).cast("double")
    approx_quantiles = percentile_approx(
        as_double, list(quantiles.values()), _SKETCH_ACCURACY
    )
    estimates = checkpoint_reliably(
        df.groupBy(*keys).agg(*build_agg_exprs(approx_quantiles))
    )
    needs_refinement = any_of(F.abs(name) >= precision_limit for name in quantiles)
    result = estimates.filter(~needs_refinement)
    imprecise = estimates.filter(needs_refinement)

    if not imprecise.isEmpty():
        refined = [
            _refine_quantile(col(value_col), col(name), quantile, precision_limit)
            for name, quantile in quantiles.items()
        ]
        grouped = join_lookup(df, imprecise, keys).groupBy(*keys)
        result = result.unionByName(
            grouped.agg(*build_agg_exprs(sort_array(array(*refined))))
        )
    return result.withColumns(
        {name: col(name).cast(decimal_type) for name in quantiles}
    )
