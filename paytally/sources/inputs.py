"""Readers for report input tables, each with an explicit schema."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from paytally.operators.days import DAY, filter_by_days
from paytally.schemas import (
    DELIVERY_SCHEMA,
    LINE_SCHEMA,
    LOADED_AT,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    RATE_SCHEMA,
    to_storage_schema,
)
from paytally.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """A directory of staging, bucket and topic snapshots, with one ``NAME.parquet`` per table.

    If the directory is a warehouse, transactions and rates are read from its staging tables.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        warehouse = Warehouse(self.spark, self.folder)
        return warehouse if warehouse.exists() else None

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def _on_all_cores(self, df: DataFrame, *unique_key: str) -> DataFrame:
        # Parsing costs far more than reading, so a scan with too few partitions is worth a shuffle.
        cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(cores, *unique_key)
            if df.rdd.getNumPartitions() < cores
            else df
        )

    def transactions(self) -> DataFrame:
        """Return one row per delivered payment status change, with its load timestamp."""
        if self._warehouse:
            return self._warehouse.transactions.read().select(
                *DELIVERY_SCHEMA.names, DAY
            )
        return self._read("staged_transactions", to_storage_schema(*DELIVERY_SCHEMA))

    def rates(self) -> DataFrame:
        """Return one row per currency pair and rate timestamp."""
        if self._warehouse:
            return self._warehouse.currencies.read().select(*RATE_SCHEMA.names, DAY)
        return self._read("staged_currencies", to_storage_schema(*RATE_SCHEMA))

    def rates_on(self, days: Iterable[date]) -> DataFrame:
        """Return the exchange rates for the given days."""
        return filter_by_days(self.rates(), "date_update", days)

    def bucket_objects(self) -> DataFrame:
        """Return the bucket's object listing."""
        return self._read(
            "bucket_objects", "file_name string, last_modified timestamp_ntz"
        )

    def bucket_lines(self) -> DataFrame:
        """Return the raw lines of the bucket's files."""
        lines_df = self._read(
            "bucket_lines",
            to_storage_schema(StructField("line_id", LongType()), *LINE_SCHEMA),
        )
        return self._on_all_cores(lines_df, "line_id")

    def loaded_files(self) -> DataFrame:
        """Return the files ingested by previous runs."""
        return self._read(
            "loaded_files", to_storage_schema(LINE_SCHEMA["file_name"], LOADED_AT)
        )

    def messages(self) -> DataFrame:
        """Return the topic's messages."""
        return self._on_all_cores(
            self._read("topic_messages", MESSAGE_SCHEMA), *MESSAGE_KEY
        )

    def mart_requests(self) -> DataFrame:
        """Return the date ranges requested for a mart refresh, as unparsed strings."""
        return self._read(
            "mart_requests", "request_id long, sdate string, edate string"
        )
