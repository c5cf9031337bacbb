"""Distributed row numbering and lag that avoid sorting a whole sequence in one task.

Rows are range-partitioned into roughly equal partitions. Window functions run within each one,
and one summary row per partition carries state across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from paytally.storage.shared import checkpoint_reliably


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them stable across reads and retries.
    return checkpoint_reliably(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )


def with_position(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global, 1-based row number in the given order."""
    partitioned = _partition_by_range(df, order_by)
    rows_before = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", rows_before.alias("rows_before"))
    )
    local_row_number = row_number().over(Window.partitionBy("range").orderBy(*order_by))
    # One offset per partition, so the broadcast is bounded.
    joined = partitioned.join(broadcast(offsets), "range")
    return joined.select(
        *df.columns, (col("rows_before") + local_row_number).alias(output_col)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], split_keys: bool
) -> DataFrame:
    """Add ``previous``: the ``order_by`` columns of the preceding row with the same key, or null.

    Set ``split_keys`` if a skewed key may be too large for one task; it costs an extra shuffle.
    """
    order_values = struct(*order_by)
    if not split_keys:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("previous", lag(order_values).over(window))

    partitioned = _partition_by_range(df, [*keys, *order_by])
    last_row = F.max(
        struct(struct(*keys).alias("key"), order_values.alias("entry"))
    ).alias("last")
    previous_last_row = lag("last").over(Window.orderBy("range")).alias("handover")
    boundary_rows = (
        partitioned.groupBy("range").agg(last_row).select("range", previous_last_row)
    )
    local_lag = lag(order_values).over(
        Window.partitionBy("range", *keys).orderBy(*order_by)
    )
    boundary_lag = when(col("handover.key") == struct(*keys), col("handover.entry"))
    # One boundary row per partition, so the broadcast is bounded.
    joined = partitioned.join(broadcast(boundary_rows), "range")
    return joined.select(
        *df.columns, coalesce(local_lag, boundary_lag).alias("previous")
    )
