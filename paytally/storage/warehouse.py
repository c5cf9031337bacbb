"""Warehouse table definitions: staging, the mart, quarantine and load audit tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from paytally.schemas import (
    COPIES,
    CURRENCIES,
    LINE_SCHEMA,
    LOADED_AT,
    MART_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    RATE_SCHEMA,
    REASON,
    TRANSACTION,
    TRANSACTION_KEY,
    TRANSACTIONS,
    fields,
    to_storage_schema,
)
from paytally.storage.folders import Folder
from paytally.storage.journal import CompletionMarkers, Journal, PendingLoads
from paytally.storage.parallel import Action, meanwhile
from paytally.storage.shared import new_scratch_path
from paytally.storage.tables import Table, VersionedTable, is_one_off

FILE_REPORT_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("route", StringType())
    .add("lines_accepted", LongType())
    .add("lines_rejected", LongType())
    .add("first_day", DateType())
    .add("last_day", DateType())
)

PARTITION_REPORT_SCHEMA = (
    StructType()
    .add("msg_partition", LongType())
    .add("first_offset", LongType())
    .add("last_offset", LongType())
    .add("messages_read", LongType())
    .add("transactions_landed", LongType())
    .add("currencies_landed", LongType())
    .add("quarantined", LongType())
)

_UTC_NOW = "convert_timezone('UTC', localtimestamp())"

# Load time and source of each row; each source populates only the columns that apply to it.
_LINEAGE_FIELDS = [
    LOADED_AT,
    LINE_SCHEMA["file_name"],
    *fields(MESSAGE_SCHEMA, *MESSAGE_KEY),
]
_LINEAGE_DEFAULTS = {field.name: "NULL" for field in _LINEAGE_FIELDS} | {
    LOADED_AT.name: _UTC_NOW
}


class Warehouse:
    """Catalog of the pipeline's tables. Tables that were never written read as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

        self.transactions = self.table(
            f"staging/{TRANSACTIONS}",
            to_storage_schema(*TRANSACTION, *_LINEAGE_FIELDS),
            day_of="transaction_dt",
            sort_by=TRANSACTION_KEY,
            defaults=_LINEAGE_DEFAULTS,
        )
        self.currencies = self.table(
            f"staging/{CURRENCIES}",
            to_storage_schema(*RATE_SCHEMA, *_LINEAGE_FIELDS),
            day_of="date_update",
            sort_by=["date_update", "currency_code"],
            defaults=_LINEAGE_DEFAULTS,
        )
        self.mart = self.versioned_table(
            "marts/daily",
            to_storage_schema(*MART_SCHEMA),
            day_of="date_update",
            small=True,
        )

        self.rejected_lines = self.table(
            "quarantine/lines",
            to_storage_schema(
                StructField("line_id", LongType()),
                *LINE_SCHEMA,
                FILE_REPORT_SCHEMA["route"],
                REASON,
            ),
            defaults={"line_id": "NULL"},
        )
        self.rejected_messages = self.table(
            "quarantine/messages", to_storage_schema(*MESSAGE_SCHEMA, REASON)
        )
        self.refused_transactions = self.table(
            f"quarantine/{TRANSACTIONS}",
            to_storage_schema(*TRANSACTION, *_LINEAGE_FIELDS, REASON),
            defaults=_LINEAGE_DEFAULTS,
        )
        self.refused_rates = self.table(
            f"quarantine/{CURRENCIES}",
            to_storage_schema(*RATE_SCHEMA, *_LINEAGE_FIELDS, REASON, COPIES),
            defaults=_LINEAGE_DEFAULTS | {COPIES.name: "1"},
        )

        self.loaded_files = self.table(
            "loads/files",
            to_storage_schema(*FILE_REPORT_SCHEMA, LOADED_AT),
            defaults=dict.fromkeys(FILE_REPORT_SCHEMA.names[1:], "NULL")
            | {LOADED_AT.name: _UTC_NOW},
            small=True,
        )
        self.failed_files = self.table(
            "loads/failed_files",
            to_storage_schema(
                *fields(FILE_REPORT_SCHEMA, "file_name", "route"), REASON, LOADED_AT
            ),
            defaults={LOADED_AT.name: _UTC_NOW},
            small=True,
        )
        self.topic_offsets = self.table(
            "loads/topic", PARTITION_REPORT_SCHEMA, small=True
        )
        self.repaired_messages = self.table("loads/repaired", MESSAGE_SCHEMA)
        self._loads = PendingLoads(spark, f"{self.path}/journal/loads")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str, schema: StructType, **options) -> Table:
        """Return an append-only table in this warehouse."""
        return Table(self.spark, f"{self.path}/{name}", schema, **options)

    def versioned_table(
        self, name: str, schema: StructType, **options
    ) -> VersionedTable:
        """Return a table in this warehouse whose day partitions can be overwritten."""
        return VersionedTable(self.spark, f"{self.path}/{name}", schema, **options)

    def journal(self, job_name: str) -> Journal:
        """Return the journal of batches that a job has started."""
        return Journal(self.spark, f"{self.path}/journal", job_name)

    def checklist(self, job_name: str) -> CompletionMarkers:
        """Return the completion markers for the committed batches that a job has processed."""
        return CompletionMarkers(self.spark, f"{self.path}/journal/{job_name}")

    def store_load(
        self,
        batch: str,
        days: Iterable[date],
        transactions: DataFrame | None,
        *other_writes: Action,
    ) -> None:
        """Stage a load's transactions, if any, in parallel with its other writes.

        Transactions commit last, so any reader that sees them also sees the load's rates. Until
        then, ``unsettled_days`` reports the load's ``days`` as pending.
        """
        with self._loads.during(batch, () if is_one_off(batch) else days):
            with meanwhile(self.spark, *other_writes) as wait_for_writes:
                if transactions is not None:
                    self.transactions.append(transactions, batch, wait_for_writes)

    def unsettled_days(self) -> set[date]:
        """Return the days to which a pending load will add transactions or rates."""
        uncommitted_days = (
            self.transactions.unfinished_days() | self.currencies.unfinished_days()
        )
        days_by_batch = self._loads.days()
        pending_days = [
            days
            for batch, days in days_by_batch.items()
            if not self.transactions.holds(batch)
        ]
        return uncommitted_days.union(*pending_days)

    def exists(self) -> bool:
        """Return whether any staging table has been created or written."""
        return Folder(self.spark, self.path).holds("staging")

    def create(self) -> "Warehouse":
        """Create both staging tables and the mart, validating any that already exist."""
        for table in (self.transactions, self.currencies, self.mart):
            table.create()
        return self
