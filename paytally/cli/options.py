"""Shared CLI options and the sources and targets built from them.

Credentials are read from environment variables to keep them out of code and process listings.
"""

import os
from argparse import ArgumentParser, Namespace
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paytally.operators.days import DayRange
from paytally.plans.compaction import TARGET_FILE_BYTES
from paytally.plans.mart import PUBLISHED_MART
from paytally.plans.topic import Targets
from paytally.queries.catalog import QUERIES
from paytally.schemas import CURRENCIES, TRANSACTIONS
from paytally.sources.bucket import Bucket, s3_options
from paytally.sources.database import Database
from paytally.sources.topic import BrokerTopic, TopicArchive, scram_options
from paytally.storage.warehouse import Warehouse
from paytally.streaming.runner import StreamRunner


def _get_env(name: str) -> str | None:
    return os.environ.get(f"PAYTALLY_{name}")


def _require_env(name: str) -> str:
    if value := _get_env(name):
        return value
    raise SystemExit(f"paytally: set the environment variable PAYTALLY_{name}")


def day(text: str) -> date:
    """Parse a 'YYYY-MM-DD' argument."""
    return date.fromisoformat(text)


def last_day(text: str) -> date | None:
    """Parse an optional end date, which a scheduler may pass as an empty string."""
    return day(text) if text else None


def day_range(start_date: date, end_date: date | None) -> DayRange:
    """Build a date range, exiting with an error if the end precedes the start."""
    try:
        return DayRange.of(start_date, end_date)
    except ValueError as error:
        raise SystemExit(f"paytally: {error}") from None


def warehouse(parser: ArgumentParser) -> None:
    """Add the warehouse path option."""
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )


def days(parser: ArgumentParser) -> None:
    """Add the positional date range arguments."""
    parser.add_argument("first_day", type=day, help="YYYY-MM-DD")
    parser.add_argument(
        "last_day", type=last_day, nargs="?", help="default: the first day"
    )


def bucket(parser: ArgumentParser) -> None:
    """Add options for the source bucket."""
    group = parser.add_argument_group(
        "bucket", "Keys: PAYTALLY_S3_ACCESS_KEY and PAYTALLY_S3_SECRET_KEY."
    )
    group.add_argument(
        "--bucket", required=True, help="a folder, such as s3a://name/prefix"
    )
    group.add_argument("--s3-endpoint", help="the address of an S3-compatible store")
    group.add_argument(
        "--crlf", action="store_true", help="lines end in CR LF, not in LF"
    )
    group.add_argument(
        "--ignore", default="", help="a pattern of names to skip, such as '*.tmp'"
    )


def topic(parser: ArgumentParser) -> None:
    """Add options for the source Kafka topic or its Parquet archive."""
    group = parser.add_argument_group(
        "topic", "Login: PAYTALLY_BROKER_USER and PAYTALLY_BROKER_PASSWORD."
    )
    source = group.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="the brokers, as host:port,host:port")
    source.add_argument(
        "--archive", help="a Parquet folder of messages, in place of a broker"
    )
    group.add_argument("--topic", default="payments", help="default: %(default)s")
    group.add_argument(
        "--partitions", type=int, help="how many the topic has; needed by --servers"
    )
    group.add_argument(
        "--source-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's Kafka source, such as maxOffsetsPerTrigger",
    )


def _add_connection_options(parser: ArgumentParser):
    group = parser.add_argument_group(
        "database",
        "Connection: PAYTALLY_JDBC_URL, PAYTALLY_JDBC_USER and PAYTALLY_JDBC_PASSWORD.",
    )
    group.add_argument(
        "--connections", type=int, default=8, help="default: %(default)s per table"
    )
    return group


def database(parser: ArgumentParser) -> None:
    """Add options for the staging tables in a relational database."""
    group = _add_connection_options(parser)
    group.add_argument(
        "--transactions-table", default=TRANSACTIONS, help="default: %(default)s"
    )
    group.add_argument(
        "--currencies-table", default=CURRENCIES, help="default: %(default)s"
    )


def published_mart(parser: ArgumentParser) -> None:
    """Add options for publishing the mart to a relational database."""
    group = _add_connection_options(parser)
    group.add_argument(
        "--mart-table", default=PUBLISHED_MART, help="default: %(default)s"
    )
    group.add_argument(
        "--revise", action="store_true", help="replace the days that it holds"
    )


def targets(parser: ArgumentParser) -> None:
    """Add options that select the target tables for ingested messages."""
    parser.add_argument(
        "--to-database",
        action="store_true",
        help="land in the database, not in the warehouse",
    )
    database(parser)


def stream(parser: ArgumentParser) -> None:
    """Add the streaming trigger interval and checkpoint location options."""
    parser.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or the like"
    )
    parser.add_argument(
        "--checkpoint", help="default: checkpoints/COMMAND in the warehouse"
    )


def grace(parser: ArgumentParser) -> None:
    """Add the grace period option, which sets how long a day accepts late data."""
    parser.add_argument(
        "--grace-hours", type=float, default=24, help="default: %(default)s"
    )


def statement(parser: ArgumentParser) -> None:
    """Add the SQL query argument."""
    parser.add_argument("statement", help="a query in Spark SQL")


def some_days(parser: ArgumentParser) -> None:
    """Add an optional date range filter."""
    parser.add_argument(
        "--days", type=day, nargs=2, metavar=("FIRST", "LAST"), help="default: all"
    )


def file_size(parser: ArgumentParser) -> None:
    """Add the target file size option for compaction."""
    default_mb = TARGET_FILE_BYTES >> 20
    parser.add_argument(
        "--target-mb", type=int, default=default_mb, help="default: %(default)s"
    )


def schemas(parser: ArgumentParser) -> None:
    """Add options for the catalog schemas that views are published to."""
    parser.add_argument(
        "--staging-schema", default="staging", help="default: %(default)s"
    )
    parser.add_argument("--mart-schema", default="marts", help="default: %(default)s")


def query(parser: ArgumentParser) -> None:
    """Add arguments for a built-in query and its input directory."""
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of: %(choices)s"
    )
    parser.add_argument("folder", help="a warehouse, or a folder of Parquet snapshots")


def output(parser: ArgumentParser) -> None:
    """Add options for writing or printing the result."""
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=100, help="rows to print; default: %(default)s"
    )


@dataclass(frozen=True)
class Context:
    """Execution context that builds a command's sources and targets from its parsed options."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse to write to, created if missing and validated otherwise."""
        return Warehouse(self.spark, self.options.warehouse).create()

    @cached_property
    def existing_warehouse(self) -> Warehouse:
        """The warehouse to read from. Exits if missing, so a mistyped path is not read as empty."""
        candidate = Warehouse(self.spark, self.options.warehouse)
        if not candidate.exists():
            raise SystemExit(f"paytally: there is no warehouse at {candidate.path}")
        return candidate

    @property
    def days(self) -> DayRange:
        """The date range to process."""
        return day_range(self.options.first_day, self.options.last_day)

    @property
    def some_days(self) -> DayRange | None:
        """The optional date range filter, or None for all dates."""
        return self.options.days and day_range(*self.options.days)

    @property
    def bucket(self) -> Bucket:
        """The source bucket."""
        credentials = _get_env("S3_ACCESS_KEY"), _get_env("S3_SECRET_KEY")
        s3_config = s3_options(self.options.s3_endpoint, *credentials)
        line_sep = "\r\n" if self.options.crlf else "\n"
        return Bucket(
            self.spark, self.options.bucket, s3_config, line_sep, self.options.ignore
        )

    @property
    def topic(self) -> BrokerTopic | TopicArchive:
        """The source Kafka topic or its Parquet archive."""
        options = self.options
        user = _get_env("BROKER_USER")
        if options.archive:
            return TopicArchive(self.spark, options.archive)
        if not options.partitions:
            raise SystemExit("paytally: --servers needs --partitions")
        auth_options = (
            scram_options(user, _require_env("BROKER_PASSWORD")) if user else {}
        )
        config = auth_options | dict(options.source_option)
        return BrokerTopic(
            self.spark, options.servers, options.topic, options.partitions, config
        )

    @property
    def database(self) -> Database:
        """The relational database, accessed over JDBC."""
        env_values = {
            key: _get_env(f"JDBC_{key.upper()}") for key in ("user", "password")
        }
        credentials = {key: value for key, value in env_values.items() if value}
        return Database(
            self.spark, _require_env("JDBC_URL"), credentials, self.options.connections
        )

    @property
    def database_tables(self) -> tuple[str, str]:
        """The database table names for transactions and exchange rates."""
        return self.options.transactions_table, self.options.currencies_table

    @property
    def targets(self) -> Targets:
        """The target tables for ingested messages. The quarantine is always in the warehouse."""
        if not self.options.to_database:
            return Targets.keyed(self.warehouse)
        quarantine = self.warehouse.rejected_messages
        return Targets.in_database(self.database, quarantine, *self.database_tables)

    @property
    def runner(self) -> StreamRunner:
        """The stream runner, configured with the checkpoint location and trigger interval."""
        default_checkpoint = f"{self.warehouse.path}/checkpoints/{self.options.command}"
        return StreamRunner(
            self.options.checkpoint or default_checkpoint, self.options.every
        )

    def emit(self, df: DataFrame) -> None:
        """Write ``df`` as Parquet if ``--output`` is set; otherwise print its first rows sorted."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.sort(*df.columns).show(self.options.show, truncate=False)
