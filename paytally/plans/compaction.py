"""Compaction of the small files that repeated loads create in a table's daily partitions."""

from collections.abc import Container, Mapping
from dataclasses import replace
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, xxhash64

from paytally.operators.days import DAY
from paytally.operators.joins import join_null_safe
from paytally.operators.rows import create_local_df
from paytally.storage.tables import Table, day_of_folder, is_compacted

TARGET_FILE_BYTES = 128 << 20


def summarize_files_by_day(table: Table, folders: list[str]) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` per ``day`` in the given folders."""
    totals = count("*").alias("files"), F.sum("length").alias("bytes")
    return table.files(folders).groupBy(DAY).agg(*totals)


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    days: Container[date] | None = None,
) -> set[date | None]:
    """Compact partitions that have more files than their size requires, and return their dates.

    The new files use the table's sort order and are verified against the old ones, which a single
    rename then supersedes (see ``Table.superseded``). Readers see no change until that rename, so
    an interrupted run is safe to retry. Loads may run concurrently. Partitions with no loads since
    their last compaction are skipped.
    """
    folders = table.folders(days)
    uncompacted_days = {
        day_of_folder(name) for name in folders if not is_compacted(name)
    }
    file_stats = summarize_files_by_day(
        table, [name for name in folders if day_of_folder(name) in uncompacted_days]
    )
    target_count = ceil(col("bytes") / target_bytes)
    file_counts = dict(
        file_stats.filter(col("files") > target_count)
        .select(DAY, target_count)
        .collect()
    )
    if not file_counts:
        return set()
    old_folders = [name for name in folders if day_of_folder(name) in file_counts]

    def verify_checksums(new_folders: list[str]) -> None:
        if _compute_checksums(table, new_folders) != _compute_checksums(
            table, old_folders
        ):
            raise OSError(
                f"the compacted files of {table.path} differ from the old ones"
            )

    replace(table, rebalance=False).rewrite(
        old_folders, _dealt(table, old_folders, file_counts), verify_checksums
    )
    return set(file_counts)


def _dealt(
    table: Table, folders: list[str], file_counts: Mapping[date | None, int]
) -> DataFrame:
    """Read the folders and repartition their rows into one partition per output file."""
    file_ranges = zip(
        file_counts, file_counts.values(), accumulate(file_counts.values(), initial=0)
    )
    # Safe to broadcast: there is only one row per day.
    ranges_df = broadcast(
        create_local_df(
            table.spark, file_ranges, f"{DAY} date, files int, first_file int"
        )
    )
    partition_id = col("first_file") + pmod(F.hash(*table.schema.names), "files")
    joined_df = join_null_safe(table.read_folders(folders), ranges_df, [DAY], "inner")
    return joined_df.repartitionById(sum(file_counts.values()), partition_id)


def _compute_checksums(table: Table, folders: list[str]) -> set[Row]:
    checksum = F.sum(xxhash64(*table.schema.names).cast("decimal(38, 0)"))
    return set(
        table.read_folders(folders).groupBy(DAY).agg(count("*"), checksum).collect()
    )
