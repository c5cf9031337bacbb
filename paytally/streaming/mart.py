"""Streaming jobs that build the daily mart from staged transactions.

Spark does not support exact distinct counts on a stream, so each job persists the receiver
accounts for each day in its own table.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructType

from paytally.functions.times import interval, day_start
from paytally.operators.days import DAY, collect_distinct_days, is_in_days
from paytally.operators.joins import anti_join
from paytally.operators.mart import (
    aggregate_by_account,
    update_running_sums,
    build_daily_mart_from_sums,
    build_daily_mart_from_totals,
)
from paytally.schemas import CONVERTED_TYPE, DELIVERY_SCHEMA, fields, to_storage_schema
from paytally.storage.parallel import run_in_parallel
from paytally.storage.shared import cached
from paytally.storage.tables import Table
from paytally.storage.warehouse import Warehouse
from paytally.streaming.dollars import RateReader, convert_batch_to_dollars
from paytally.streaming.runner import Stream, StreamRunner

# Maximum receivers per batch to fetch by point lookup, starting with the days that have the fewest.
_MAX_POINT_LOOKUPS = 1_000

_TOTALS_SCHEMA = (
    StructType()
    .add("tx_date", DateType())
    .add("account", LongType())
    .add("dollars", DecimalType(36, 8))
    .add("row_count", LongType())
)
_RECEIVERS_SCHEMA = StructType(fields(_TOTALS_SCHEMA, "tx_date", "account"))
_SUMS_SCHEMA = (
    StructType(fields(_TOTALS_SCHEMA, "dollars", "row_count"))
    .add("account_rows", LongType())
    .add("accounts", LongType())
    .add(DAY, DateType())
    .add("last_batch", StringType())
)


def _compute_daily_totals(converted: DataFrame) -> DataFrame:
    return aggregate_by_account(converted, [DAY]).withColumn("tx_date", col(DAY))


def _find_new_receivers(totals: DataFrame, receivers: Table, batch: str) -> DataFrame:
    """Return the (day, account) pairs not seen in any earlier batch.

    Late data adds a few receivers to each of many old days. Those days avoid a full scan: their
    files are sorted by account, so a pushed-down account filter skips all but a few Parquet pages.
    """
    pairs = totals.select(*_RECEIVERS_SCHEMA.names).dropna()
    lookup_days = set()
    scan_days = set()
    running_count = 0
    for day, count in sorted(
        pairs.groupBy("tx_date").count().collect(), key=lambda row: row[1]
    ):
        running_count += count
        (lookup_days if running_count <= _MAX_POINT_LOOKUPS else scan_days).add(day)
    accounts = {
        row.account
        for row in pairs.filter(is_in_days("tx_date", lookup_days)).collect()
    }
    lookup_matches = receivers.read_without(batch, lookup_days).filter(
        col("account").isin(accounts)
    )
    return anti_join(
        pairs,
        receivers.read_without(batch, scan_days).union(lookup_matches),
        _RECEIVERS_SCHEMA.names,
    )


def keep_mart_current(
    transactions: Stream,
    read_rates: RateReader,
    warehouse: Warehouse,
    runner: StreamRunner,
) -> None:
    """After each batch, overwrite the mart partitions for the affected days.

    Each batch updates the daily running sums and appends only receivers that are new for their day.
    Payments use the rates available on arrival. If rates can arrive late, use ``refresh_mart``.
    """
    receivers = warehouse.table(
        "streams/mart_receivers",
        _RECEIVERS_SCHEMA,
        day_of="tx_date",
        sort_by=["account"],
    )
    sums = warehouse.versioned_table("streams/mart_sums", _SUMS_SCHEMA, small=True)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(
            _compute_daily_totals(convert_batch_to_dollars(batch_df, read_rates)),
            eager=False,
        ) as totals:
            receivers.append(_find_new_receivers(totals, receivers, batch), batch)
            if sums.read().filter(col("last_batch") == batch).isEmpty():
                updated_sums = update_running_sums(
                    sums.read(), totals, receivers.read_batches([batch])
                )
                sums.replace(updated_sums.withColumn("last_batch", lit(batch)))
            is_affected_day = is_in_days(DAY, collect_distinct_days(totals, "tx_date"))
        warehouse.mart.replace(
            build_daily_mart_from_sums(sums.read().filter(is_affected_day))
        )

    runner.run(transactions, process_batch)


def late_rows_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for converted rows that arrived too late for ``close_days``."""
    schema = to_storage_schema(*DELIVERY_SCHEMA).add("amount_dollars", CONVERTED_TYPE)
    return warehouse.table("quarantine/late", schema)


def close_days(
    transactions: Stream,
    read_rates: RateReader,
    warehouse: Warehouse,
    runner: StreamRunner,
    grace_period: timedelta = timedelta(hours=24),
) -> None:
    """Insert each day into the mart once, from a stream ordered by ``loaded_at``.

    A day's deadline is ``grace_period`` after it ends at midnight, and the day closes once any row
    is loaded after that. Rows that miss the deadline or belong to a closed day go to
    ``late_rows_table``. A watermark would drop them silently and make lateness depend on batch
    boundaries. A day affected by a pending load stays open until that load commits.
    """
    totals = warehouse.table("streams/on_time_totals", _TOTALS_SCHEMA, day_of="tx_date")
    deadline_offset = timedelta(days=1) + grace_period
    deadline_markers = warehouse.checklist("deadlines")

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        closed_days = warehouse.mart.days()
        converted = convert_batch_to_dollars(batch_df, read_rates)
        deadline = day_start(col(DAY)) + interval(deadline_offset)
        is_late = (col("loaded_at") > deadline) | is_in_days(DAY, closed_days)
        run_in_parallel(
            batch_df.sparkSession,
            lambda: totals.append(
                _compute_daily_totals(converted.filter(~is_late)), batch
            ),
            lambda: late_rows_table(warehouse).append(converted.filter(is_late), batch),
        )
        (max_loaded_at,) = batch_df.select(F.max("loaded_at")).first()
        pending_days = warehouse.unsettled_days()
        open_days = (totals.days() | pending_days) - closed_days
        deadline_markers.tick(
            str(day)
            for day in open_days
            if max_loaded_at - datetime.combine(day, time.min) > deadline_offset
        )
        not_due_days = set(
            map(date.fromisoformat, deadline_markers.open_among(map(str, open_days)))
        )
        if days_to_close := open_days - not_due_days - pending_days:
            warehouse.mart.replace(
                build_daily_mart_from_totals(totals.read(days_to_close))
            )

    runner.run(transactions, process_batch)
