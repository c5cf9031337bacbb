"""CLI command handlers: thin wrappers that pass the configured sources and targets to a job."""

from collections.abc import Callable, Iterable
from datetime import date, timedelta

from paytally.cli import options
from paytally.cli.options import Context
from paytally.operators.messages import with_upper_case_type
from paytally.plans import (
    compaction,
    extract,
    files,
    mart,
    staging,
    summaries,
    topic,
    views,
)
from paytally.queries.catalog import QUERIES
from paytally.streaming import dollars, landing, monitors
from paytally.streaming import mart as live_mart

Command = Callable[[Context], None]

# Maps each command name to its handler and the functions that add its options to a parser.
COMMANDS: dict[str, tuple[Command, tuple[Callable, ...]]] = {}


def _register_command(*option_groups: Callable) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, option_groups
        return handler

    return register


def _print_days(days: Iterable[date]) -> None:
    for day in days:
        print(day)


@_register_command(options.warehouse)
def create_tables(job: Context) -> None:
    """Create the staging and mart tables, or validate them if they already exist."""
    print(job.warehouse.path)


@_register_command(options.warehouse, options.bucket, options.days, options.output)
def hourly(job: Context) -> None:
    """Load new bucket files, then insert missing days into the mart."""
    job.emit(files.run_hourly(job.bucket, job.warehouse, job.days))


@_register_command(options.warehouse, options.bucket, options.output)
def load_files(job: Context) -> None:
    """Load new bucket files into staging."""
    job.emit(files.load_new_files(job.bucket, job.warehouse))


@_register_command(options.warehouse, options.topic, options.targets, options.output)
def land_topic(job: Context) -> None:
    """Ingest new messages, resuming from the stored offsets."""
    job.emit(topic.land_new_messages(job.topic, job.targets, job.warehouse))


@_register_command(options.warehouse, options.topic, options.days, options.output)
def topic_to_mart(job: Context) -> None:
    """Ingest new messages, then insert missing days into the mart."""
    job.emit(topic.run_topic_to_mart(job.topic, job.warehouse, job.days))


@_register_command(options.warehouse, options.targets)
def replay_quarantine(job: Context) -> None:
    """Replay messages quarantined only because their type has the wrong letter case."""
    warehouse = job.existing_warehouse
    topic.replay_quarantine(with_upper_case_type, job.targets, warehouse)


@_register_command(options.warehouse, options.database)
def extract_database(job: Context) -> None:
    """Extract new transactions and exchange rates from a relational database into staging."""
    extract.extract_to_staging(job.database, job.warehouse, *job.database_tables)


@_register_command(options.warehouse, options.days)
def update_mart(job: Context) -> None:
    """Insert missing days into the mart and list the days in range that have transactions."""
    _print_days(mart.update_mart(job.existing_warehouse, job.days))


@_register_command(options.warehouse)
def refresh_mart(job: Context) -> None:
    """Recompute and list the days that received new rows since the last refresh."""
    _print_days(mart.refresh_mart(job.existing_warehouse))


@_register_command(options.warehouse, options.days, options.output)
def preview_mart(job: Context) -> None:
    """Compute mart rows from current staging data without writing them to the mart."""
    job.emit(mart.mart_of_staging(job.existing_warehouse, job.days))


@_register_command(options.warehouse, options.days, options.output)
def verify_mart(job: Context) -> None:
    """Reconcile the mart against staging and report each day as current, stale or missing."""
    job.emit(mart.verify_mart(job.existing_warehouse, job.days))


@_register_command(options.warehouse, options.days, options.published_mart)
def publish_mart(job: Context) -> None:
    """Publish the mart days missing from a database table and print their count."""
    mart_df = job.existing_warehouse.mart.read(job.days)
    print(
        mart.publish_mart(
            mart_df, job.database, job.options.mart_table, job.options.revise
        )
    )


@_register_command(options.warehouse, options.bucket, options.topic, options.output)
def fill_gaps(job: Context) -> None:
    """Backfill staging with missing transactions from the bucket and the topic."""
    job.emit(
        staging.merge_feeds(job.bucket.read_lines(), job.topic.read(), job.warehouse)
    )


@_register_command(options.warehouse)
def deduplicate(job: Context) -> None:
    """Write the most recently delivered record for each transaction key to the clean table."""
    warehouse = job.existing_warehouse
    staging.deduplicate(warehouse.transactions.read(), warehouse)


@_register_command(options.warehouse, options.days)
def summarize_receivers(job: Context) -> None:
    """Store the daily summaries used to estimate receivers over any period."""
    warehouse = job.existing_warehouse
    summaries.store_receiver_summaries(warehouse.transactions.read(job.days), warehouse)


@_register_command(
    options.warehouse, options.statement, options.some_days, options.output
)
def sql(job: Context) -> None:
    """Query the views transactions, currencies, transactions_dollars and mart."""
    views.create_views(job.existing_warehouse, job.some_days)
    job.emit(job.spark.sql(job.options.statement))


@_register_command(options.warehouse, options.schemas)
def publish_views(job: Context) -> None:
    """Create and list persistent catalog views for staging, dollar transactions and the mart."""
    schemas = job.options.staging_schema, job.options.mart_schema
    print(*views.publish_warehouse(job.existing_warehouse, *schemas).values(), sep="\n")


@_register_command(options.warehouse, options.some_days, options.file_size)
def compact(job: Context) -> None:
    """Compact small files in staging and list the superseded directories."""
    for table in (
        job.existing_warehouse.transactions,
        job.existing_warehouse.currencies,
    ):
        compaction.compact(table, job.options.target_mb << 20, job.some_days)
        for directory in table.superseded():
            print(directory)


@_register_command(options.query, options.output)
def report(job: Context) -> None:
    """Run a built-in report, audit or model."""
    job.emit(QUERIES[job.options.query](job.spark, job.options.folder))


@_register_command(options.warehouse, options.bucket, options.stream)
def stream_files(job: Context) -> None:
    """Load each payment file as it appears in the bucket."""
    landing.ingest_payment_files(job.bucket, job.warehouse, job.runner)


@_register_command(options.warehouse, options.topic, options.targets, options.stream)
def stream_topic(job: Context) -> None:
    """Ingest messages as they arrive."""
    landing.land_messages(job.topic.stream(), job.targets, job.runner)


@_register_command(options.warehouse, options.topic, options.stream)
def stream_distinct(job: Context) -> None:
    """Ingest transaction messages as they arrive, deduplicating redeliveries."""
    landing.land_new_transactions(job.topic.stream(), job.warehouse, job.runner)


@_register_command(options.warehouse, options.topic, options.stream)
def stream_dollars(job: Context) -> None:
    """Convert the topic's completed payments to dollars using the staged exchange rates."""
    warehouse = job.existing_warehouse
    read_rates = warehouse.currencies.read
    dollars.convert_with_stored_rates(
        job.topic.stream(), read_rates, warehouse, job.runner
    )


@_register_command(options.warehouse, options.topic, options.stream)
def stream_rate_join(job: Context) -> None:
    """Convert completed payments to dollars by joining them with rates from the same topic."""
    dollars.TopicRateJoin(job.warehouse).run(job.topic.stream(), job.runner)


@_register_command(options.warehouse, options.topic, options.stream)
def stream_volume(job: Context) -> None:
    """Track the topic's volume by hour, currency and status."""
    monitors.track_hourly_volume(job.topic.stream(), job.warehouse, job.runner)


@_register_command(options.warehouse, options.topic, options.stream)
def stream_rates(job: Context) -> None:
    """Track the current exchange rate for each currency pair."""
    monitors.track_current_rates(job.topic.stream(), job.warehouse, job.runner)


@_register_command(options.warehouse, options.stream)
def stream_mart(job: Context) -> None:
    """Update the mart as rows reach staging, including late-arriving data."""
    warehouse = job.existing_warehouse
    staged_df = warehouse.transactions.stream()
    read_rates = warehouse.currencies.read
    live_mart.keep_mart_current(staged_df, read_rates, warehouse, job.runner)


@_register_command(options.warehouse, options.stream, options.grace)
def stream_closed_days(job: Context) -> None:
    """Insert each day into the mart once its grace period is over."""
    warehouse = job.existing_warehouse
    grace_period = timedelta(hours=job.options.grace_hours)
    staged_df = warehouse.transactions.stream()
    read_rates = warehouse.currencies.read
    live_mart.close_days(staged_df, read_rates, warehouse, job.runner, grace_period)


@_register_command(options.warehouse, options.stream)
def stream_statuses(job: Context) -> None:
    """Track the current status of every payment."""
    warehouse = job.existing_warehouse
    monitors.track_statuses(warehouse.transactions.stream(), warehouse, job.runner)


@_register_command(options.warehouse, options.stream)
def stream_open_payments(job: Context) -> None:
    """Track payments that have started but not yet finished."""
    warehouse = job.existing_warehouse
    monitors.track_open_payments(warehouse.transactions.watch(), warehouse, job.runner)
