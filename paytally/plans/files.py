"""File ingestion: load each new bucket file into staging exactly once, then update the mart."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, count, when

from paytally.functions.file_names import ROUTES
from paytally.functions.times import day_of
from paytally.operators.days import DayRange
from paytally.operators.files import LOAD_ORDER, classify_files
from paytally.operators.lines import LINE_SCHEMAS, validate_lines, rate_line_order
from paytally.operators.rows import accepted, create_local_df, filter_rejected
from paytally.plans.mart import update_mart
from paytally.plans.rates import DeduplicatingRateSink
from paytally.schemas import (
    CURRENCIES,
    LINE_SCHEMA,
    REASON,
    TRANSACTIONS,
    to_storage_schema,
)
from paytally.sources.bucket import READ_ERRORS, Bucket
from paytally.storage.shared import cached
from paytally.storage.tables import new_batch_name
from paytally.storage.warehouse import FILE_REPORT_SCHEMA, Warehouse

# Combined schema for validated lines from either route.
_FIELDS = {field.name: field for schema in LINE_SCHEMAS.values() for field in schema}
_VALIDATED_SCHEMA = to_storage_schema(
    *LINE_SCHEMA, FILE_REPORT_SCHEMA["route"], REASON, *_FIELDS.values()
)


class FailedFilesError(OSError):
    """Some files could not be read. All others were loaded.

    Attributes:
        reasons: Maps each failed file name to 'missing' or 'unreadable'.
    """

    def __init__(self, reasons: Mapping[str, str]):
        super().__init__(f"{len(reasons)} file(s) could not be loaded: {dict(reasons)}")
        self.reasons = reasons


class _File(NamedTuple):
    name: str
    route: str
    objects: Sequence[str]


class _FileStats(NamedTuple):
    accepted: int | None = 0
    rejected: int | None = 0
    days: Sequence[date] = ()


def run_hourly(bucket: Bucket, warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Load new files, insert the days missing from the mart, and return the file report.

    The mart update is skipped if any file fails, since an incomplete day would never be corrected.
    """
    report = load_new_files(bucket, warehouse)
    update_mart(warehouse, days)
    return report


def load_new_files(
    bucket: Bucket,
    warehouse: Warehouse,
    routes: Collection[str] = ROUTES,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Load every file whose name is not in ``loaded_files``, and return a per-file report.

    Files are processed in load order, in batches that are committed independently, so a failure
    during a long backlog does not lose progress. Unfinished batches from earlier runs resume first.
    Files outside ``routes`` remain pending.

    A file that is unreadable, or was deleted after listing, writes no rows and remains pending. It
    is recorded in ``failed_files``, and ``FailedFilesError`` is raised once the others are loaded.
    """
    journal = warehouse.journal("files")
    load_log = warehouse.loaded_files
    prior_batches, failures = load_log.batches(), {}
    for batch, files in journal.entries(skip=prior_batches).items():
        failures |= _load_batch(
            bucket, warehouse, [_File(*file) for file in files], batch
        )

    # Spark needs the file names to plan a scan, so they are collected; file contents never are.
    objects_by_file = bucket.contents()
    listing_df = classify_files(
        bucket.listing(objects_by_file.keys() - failures.keys()), load_log.read()
    )
    new_files_df = listing_df.filter(col("is_new") & col("route").isin(*routes)).select(
        *LOAD_ORDER, "route"
    )
    pending_files = [
        _File(name, route, objects_by_file[name])
        for _, name, route in sorted(new_files_df.collect())
    ]
    for files in batched(pending_files, files_per_batch):
        failures |= _load_batch(bucket, warehouse, files, journal.add(files))
    if failures:
        raise FailedFilesError(failures)
    return load_log.read_batches(load_log.batches() - prior_batches).select(
        *FILE_REPORT_SCHEMA.names
    )


def mark_as_loaded(files: DataFrame, warehouse: Warehouse) -> None:
    """Record each ``file_name`` as loaded without reading it, e.g. when onboarding a bucket."""
    warehouse.loaded_files.append(files, new_batch_name("adopted"))


def _load_batch(
    bucket: Bucket, warehouse: Warehouse, files: Sequence[_File], batch: str
) -> dict[str, str]:
    """Load and record the readable files, and return the failure reason for each of the others."""
    tables = {TRANSACTIONS: warehouse.transactions, CURRENCIES: warehouse.currencies}
    committed_routes = {route for route, table in tables.items() if table.holds(batch)}
    routes = {file.route for file in files}
    previously_failed = _get_previously_failed_files(warehouse, batch)
    files = [file for file in files if file.name not in previously_failed]

    with _read(bucket, files) as (validated_df, file_stats, read_failures):
        # If an earlier attempt committed a file's rows, it counts as loaded, with unknown stats.
        failed_files = [
            file
            for file in files
            if file.name in read_failures and file.route not in committed_routes
        ]
        failures = _record_failures(warehouse, batch, failed_files, read_failures)
        days = {day for stats in file_stats.values() for day in stats.days}
        _store(validated_df, routes, days, warehouse, batch)

    file_stats |= dict.fromkeys(read_failures, _FileStats(None, None))
    report = [
        _build_report_row(file, file_stats)
        for file in files
        if file.name not in failures
    ]
    warehouse.loaded_files.append(
        create_local_df(bucket.spark, report, FILE_REPORT_SCHEMA), batch
    )
    return failures


def _get_previously_failed_files(warehouse: Warehouse, batch: str) -> set[str]:
    """Return the files that failed in earlier attempts at a batch. A later batch retries them."""
    failure_log = warehouse.failed_files
    attempts = [name for name in failure_log.batches() if name.startswith(f"{batch}.")]
    return (
        {row.file_name for row in failure_log.read_batches(attempts).collect()}
        if attempts
        else set()
    )


def _record_failures(
    warehouse: Warehouse, batch: str, files: Sequence[_File], reasons: Mapping[str, str]
) -> dict[str, str]:
    if files:
        rows = [(file.name, file.route, reasons[file.name]) for file in files]
        failures_df = create_local_df(
            warehouse.spark, rows, "file_name string, route string, reason string"
        )
        warehouse.failed_files.append(
            failures_df, f"{batch}.{new_batch_name('attempt')}"
        )
    return {file.name: reasons[file.name] for file in files}


@contextmanager
def _read(
    bucket: Bucket, files: Sequence[_File]
) -> Iterator[tuple[DataFrame, dict[str, _FileStats], dict[str, str]]]:
    """Yield validated lines and stats for the readable files, and failure reasons for the rest."""
    read_failures = {}
    while True:
        readable_files = [
            file
            for file in files
            if file.route in LINE_SCHEMAS and file.name not in read_failures
        ]
        with ExitStack() as stack:
            try:
                validated_df = stack.enter_context(
                    cached(_validate_files(bucket, readable_files), eager=False)
                )
                file_stats = _collect_file_stats(validated_df)
            except READ_ERRORS:
                if not (
                    new_failures := bucket.failures(
                        {file.name: file.objects for file in readable_files}
                    )
                ):
                    raise
                read_failures |= new_failures
            else:
                yield validated_df, file_stats, read_failures
                return


def _validate_files(bucket: Bucket, files: Sequence[_File]) -> DataFrame:
    validated_df = create_local_df(bucket.spark, [], _VALIDATED_SCHEMA)
    for route in LINE_SCHEMAS:
        if objects_by_file := {
            file.name: file.objects for file in files if file.route == route
        }:
            route_df = validate_lines(bucket.read_lines(objects_by_file), route)
            validated_df = validated_df.unionByName(route_df, allowMissingColumns=True)
    return validated_df


def _collect_file_stats(validated_df: DataFrame) -> dict[str, _FileStats]:
    # Only one row per file in the batch is collected to the driver.
    day = coalesce(day_of("transaction_dt"), day_of("date_update"))
    accepted_day = when(col("reason").isNull(), day)
    agg_exprs = count(accepted_day), count("reason"), collect_set(accepted_day)
    rows = validated_df.groupBy("file_name").agg(*agg_exprs).collect()
    return {name: _FileStats(*stats) for name, *stats in rows}


def _store(
    validated_df: DataFrame,
    routes: set[str],
    days: set[date],
    warehouse: Warehouse,
    batch: str,
) -> None:
    valid_by_route = {
        route: accepted(validated_df)
        .filter(col("route") == route)
        .select("file_name", *schema.names)
        for route, schema in LINE_SCHEMAS.items()
        if route in routes
    }
    extra_writes = [
        lambda: warehouse.rejected_lines.append(filter_rejected(validated_df), batch)
    ]
    if CURRENCIES in valid_by_route:
        rate_sink = DeduplicatingRateSink(warehouse, rate_line_order())
        extra_writes.append(lambda: rate_sink.append(valid_by_route[CURRENCIES], batch))
    warehouse.store_load(batch, days, valid_by_route.get(TRANSACTIONS), *extra_writes)


def _build_report_row(file: _File, file_stats: Mapping[str, _FileStats]) -> tuple:
    stats = file_stats.get(file.name, _FileStats())
    first_day = min(stats.days, default=None)
    last_day = max(stats.days, default=None)
    return file.name, file.route, stats.accepted, stats.rejected, first_day, last_day
