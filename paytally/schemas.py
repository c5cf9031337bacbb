"""Record schemas, key columns and business constants.

These schemas are stricter than what Spark enforces: ``VarcharType`` sets the maximum string length
that a load accepts, and ``nullable=False`` marks required fields.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

# Currency codes: the dollar, and the currency that must be quoted for a day's dollar payments to count.
DOLLAR = "420"
DOLLAR_COUNTERPART = "410"

# The sender account for test payments, which are excluded from turnover.
TEST_ACCOUNT = -1

# Payment statuses.
QUEUED = "queued"
PROCESSING = "processing"
DONE = "done"
DECLINED = "declined"

# Staging table names.
TRANSACTIONS = "transactions"
CURRENCIES = "currencies"

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(38, 2)
CONVERTED_TYPE = DecimalType(26, 8)
DIVISOR_TYPE = DecimalType(5, 2)

TRANSACTION = (
    StructType()
    .add("operation_id", VarcharType(36), nullable=False)
    .add("account_number_from", LongType())
    .add("account_number_to", LongType())
    .add("currency_code", VarcharType(3))
    .add("country", VarcharType(128))
    .add("status", VarcharType(32))
    .add("transaction_type", VarcharType(32))
    .add("amount", AMOUNT_TYPE)
    .add("transaction_dt", TimestampNTZType(), nullable=False)
)
TRANSACTION_KEY = ["operation_id", "transaction_dt"]

RATE_SCHEMA = (
    StructType()
    .add("date_update", TimestampNTZType(), nullable=False)
    .add("currency_code", VarcharType(3), nullable=False)
    .add("currency_code_with", VarcharType(3), nullable=False)
    .add("currency_code_div", DIVISOR_TYPE)
)
CURRENCY_PAIR = ["currency_code", "currency_code_with"]
RATE_KEY = ["date_update", *CURRENCY_PAIR]

MART_SCHEMA = (
    StructType()
    .add("date_update", DateType(), nullable=False)
    .add("currency_from", VarcharType(3))
    .add("amount_total", AMOUNT_TYPE)
    .add("cnt_transactions", LongType())
    .add("avg_transactions_per_account", AMOUNT_TYPE)
    .add("cnt_accounts_make_transactions", LongType())
)
MART_KEY = ["date_update"]

LINE_SCHEMA = StructType().add("file_name", StringType()).add("line_text", StringType())

MESSAGE_SCHEMA = (
    StructType()
    .add("msg_partition", LongType())
    .add("msg_offset", LongType())
    .add("msg_time", TimestampNTZType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
)
MESSAGE_KEY = ["msg_partition", "msg_offset"]
DELIVERY_ORDER = ["msg_time", *MESSAGE_KEY]

LOADED_AT = StructField("loaded_at", TimestampNTZType())
REASON = StructField("reason", StringType())
COPIES = StructField("copies", LongType())

# A transaction with its load timestamp.
DELIVERY_SCHEMA = StructType([*TRANSACTION, LOADED_AT])


def fields(schema: StructType, *names: str) -> list[StructField]:
    """Return the named fields of a schema, in the order given."""
    return [schema[name] for name in names]


def max_length(field: StructField) -> int | None:
    """Return the maximum length of a varchar field, or None for any other type."""
    return field.dataType.length if isinstance(field.dataType, VarcharType) else None


def to_storage_schema(*declared_fields: StructField) -> StructType:
    """Build a storage schema with every field nullable and varchar types replaced by strings."""
    return StructType(
        [
            StructField(
                field.name, StringType() if max_length(field) else field.dataType
            )
            for field in declared_fields
        ]
    )
