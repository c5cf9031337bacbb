"""Maintain the current status of each payment from updates that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, TimestampNTZType

from paytally.operators.payments import current_status, select_status_entries
from paytally.schemas import LOADED_AT, TRANSACTION, fields, to_storage_schema
from paytally.storage.changes import ChangeTable
from paytally.storage.tables import new_batch_name
from paytally.storage.warehouse import Warehouse

STATUS_SCHEMA = to_storage_schema(
    *fields(TRANSACTION, "operation_id", "status", "amount", "transaction_dt"),
    LOADED_AT,
    StructField("first_dt", TimestampNTZType()),
)


def status_table(warehouse: Warehouse) -> ChangeTable:
    """Return the status table, with one row per payment."""
    return ChangeTable(
        warehouse.table("marts/payment_status", STATUS_SCHEMA), current_status
    )


def upsert_statuses(transactions: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch of transactions into the status table. Reapplying a batch changes no rows.

    The batch is appended as one entry per payment, without reading the existing data.
    """
    entries = current_status(select_status_entries(transactions))
    status_table(warehouse).append(entries, new_batch_name("statuses"))
