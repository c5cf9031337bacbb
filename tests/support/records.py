"""Record builders with valid defaults, so each test overrides only the fields it needs.

All payments, rates and messages here are synthetic.
"""

import json
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from paytally.schemas import (
    DELIVERY_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    RATE_SCHEMA,
    to_storage_schema,
)


def uuid(number=1):
    return f"abcdef00-0000-4000-8000-{number:012d}"


PAYMENT = {
    "operation_id": uuid(),
    "account_number_from": 1,
    "account_number_to": 2,
    "currency_code": "415",
    "country": "varelia",
    "status": "done",
    "transaction_type": "fee",
    "amount": "10.00",
    "transaction_dt": "2022-10-01 12:00:00",
}


def payment(**overrides):
    """Build a staged transaction record. Amounts and timestamps may be passed as strings."""
    return PAYMENT | {"loaded_at": "2022-10-01 13:00"} | overrides


def rate(currency_code="415", against="420", div="2.00", time="2022-10-01"):
    return dict(zip(RATE_SCHEMA.names, (time, currency_code, against, div)))


def payment_line(**overrides):
    return ",".join(map(str, (PAYMENT | overrides).values()))


def rate_line(currency_code="415", against="420", div="2.00", time="2022-10-01"):
    return f"{currency_code},{against},{time},{div}"


def _json_object(texts):
    members = [
        f'"{name}":{raw_json}'
        for name, raw_json in texts.items()
        if raw_json is not None
    ]
    return "{" + ",".join(members) + "}"


def payment_json(**texts):
    """Build a transaction payload. Overrides are raw JSON strings; None omits the field."""
    defaults = {name: json.dumps(value) for name, value in PAYMENT.items()} | {
        "amount": "10.00"
    }
    return _json_object(defaults | texts)


def rate_json(**texts):
    """Build a rate payload. Overrides are raw JSON strings; None omits the field."""
    defaults = {
        "date_update": '"2022-10-01T00:00:00"',
        "currency_code": '"415"',
        "currency_code_with": '"420"',
        "currency_with_div": "2.00",
    }
    return _json_object(defaults | texts)


def encode_envelope(object_type, payload, nested=False):
    """Serialize a message to bytes, with the payload as a string or, if ``nested``, as raw JSON."""
    texts = {
        "object_type": json.dumps(object_type),
        "payload": payload if nested else json.dumps(payload),
    }
    return _json_object(texts).encode()


def payment_message(amount="10.00", **overrides):
    texts = {name: json.dumps(value) for name, value in overrides.items()}
    return encode_envelope("TRANSACTION", payment_json(amount=amount, **texts))


def rate_message(div="2.00", **overrides):
    texts = {name: json.dumps(value) for name, value in overrides.items()}
    return encode_envelope("CURRENCY", rate_json(currency_with_div=div, **texts))


def kafka_record(offset, value, partition=0, time="2022-10-01 12:00"):
    """Build a Kafka record with the given partition, offset and timestamp."""
    return dict(zip(MESSAGE_SCHEMA.names, (partition, offset, time, None, value)))


def _cast_value(value, field):
    if isinstance(value, str) and isinstance(field.dataType, DecimalType):
        return Decimal(value)
    if isinstance(value, str) and isinstance(field.dataType, TimestampNTZType):
        return datetime.fromisoformat(value)
    return value


def to_arrow_table(rows, schema):
    typed_rows = [
        {field.name: _cast_value(row[field.name], field) for field in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(to_storage_schema(*schema)))


class DataFrameFactory:
    """Builds DataFrames from test records."""

    def __init__(self, spark):
        self._spark = spark

    def _frame(self, rows, schema):
        return self._spark.createDataFrame(
            to_arrow_table(rows, schema), to_storage_schema(*schema)
        )

    def rows(self, schema_ddl, *rows):
        schema = StructType.fromDDL(schema_ddl)
        return self._frame([dict(zip(schema.names, row)) for row in rows], schema)

    def transactions(self, *rows):
        return self._frame(rows, DELIVERY_SCHEMA)

    def rates(self, *rows):
        return self._frame(rows, RATE_SCHEMA)

    def lines(self, file_name, *texts):
        return self._frame(
            [{"file_name": file_name, "line_text": text} for text in texts], LINE_SCHEMA
        )

    def records(self, *rows):
        return self._frame(rows, MESSAGE_SCHEMA)

    def messages(self, *values):
        return self.records(
            *[kafka_record(offset, value) for offset, value in enumerate(values)]
        )
