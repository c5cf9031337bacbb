"""Persisted daily receiver summaries that roll up to any period without rescanning transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DateType, LongType, StructType

from paytally.operators.sketches import build_receiver_summaries
from paytally.storage.tables import VersionedTable
from paytally.storage.warehouse import Warehouse

SUMMARY_SCHEMA = (
    StructType()
    .add("tx_date", DateType())
    .add("row_count", LongType())
    .add("receivers", BinaryType())
)


def summary_table(warehouse: Warehouse) -> VersionedTable:
    """Return the receiver summary table, with one row of at most 16 kB per day."""
    return warehouse.versioned_table(
        "marts/receivers", SUMMARY_SCHEMA, day_of="tx_date", small=True
    )


def store_receiver_summaries(transactions: DataFrame, warehouse: Warehouse) -> None:
    """Summarize complete days of transactions, overwriting existing summaries for those days."""
    summary_table(warehouse).replace(build_receiver_summaries(transactions))
