"""Load rates into staging with a unique key constraint. Existing rates are never overwritten."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from paytally.functions.conditions import first_matching_label, has_null_required_column
from paytally.functions.ordering import SortKeys
from paytally.operators.days import collect_distinct_days
from paytally.operators.lines import validate_lines, rate_line_order
from paytally.operators.rows import (
    accepted,
    first_per_key,
    filter_rejected,
    subtract_with_counts,
    require_unique,
)
from paytally.schemas import CURRENCIES, RATE_SCHEMA, RATE_KEY
from paytally.storage.parallel import run_in_parallel
from paytally.storage.shared import cached
from paytally.storage.tables import new_batch_name
from paytally.storage.warehouse import Warehouse


@dataclass(frozen=True)
class DeduplicatingRateSink:
    """A sink that deduplicates by key before writing to the rate table.

    If several incoming rates share a new key, the first by ``order`` is kept. Rejected rows go to
    ``refused_rates`` with a reason (missing_key or repeated_key) and an occurrence count.
    """

    warehouse: Warehouse
    order: SortKeys

    def append(self, df: DataFrame, batch: str) -> None:
        """Insert rates with new keys, unless a batch with this name is already committed."""
        table = self.warehouse.currencies
        existing_df = table.read_without(
            batch, collect_distinct_days(df, "date_update") if table.batches() else ()
        )
        incoming_df = first_per_key(df.dropna(subset=RATE_KEY), RATE_KEY, self.order)
        reason = first_matching_label(
            missing_key=has_null_required_column(RATE_SCHEMA), repeated_key=lit(True)
        )
        with cached(
            incoming_df.join(existing_df, RATE_KEY, "left_anti").select(*df.columns)
        ) as new_df:
            rejected_df = subtract_with_counts(df, new_df).withColumn("reason", reason)
            run_in_parallel(
                self.warehouse.spark,
                lambda: table.append(new_df, batch),
                lambda: self.warehouse.refused_rates.append(rejected_df, batch),
            )


def merge_rate_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge rate file lines into the rate table, and return the table with an ``outcome`` column.

    The outcome is 'inserted' for a new key, 'conflict' if the incoming rate differs from the
    existing one (which is retained), and 'kept' otherwise.
    """
    batch = new_batch_name("rates")
    with cached(validate_lines(lines, CURRENCIES)) as validated_df:
        run_in_parallel(
            warehouse.spark,
            lambda: DeduplicatingRateSink(warehouse, rate_line_order()).append(
                accepted(validated_df), batch
            ),
            lambda: warehouse.rejected_lines.append(
                filter_rejected(validated_df), batch
            ),
        )
    merged_df = warehouse.currencies.read()
    require_unique(merged_df, RATE_KEY)

    incoming_df = first_per_key(
        accepted(validated_df), RATE_KEY, rate_line_order()
    ).select(*RATE_KEY, struct("currency_code_div").alias("offer"))
    outcome = first_matching_label(
        inserted=col("batch") == batch,
        conflict=col("offer") != struct("currency_code_div"),
        kept=lit(True),
    )
    return merged_df.join(incoming_df, RATE_KEY, "left").select(
        *RATE_SCHEMA.names, outcome.alias("outcome")
    )
