"""Small edge-case input tables with frequent ties, nulls, duplicates and extreme values.

Every field is sampled from a small set of values so that rows collide on many combinations of
columns. The malformed lines and messages are synthetic.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from paytally.schemas import (
    DELIVERY_SCHEMA,
    LINE_SCHEMA,
    LOADED_AT,
    MESSAGE_SCHEMA,
    RATE_SCHEMA,
    TRANSACTION,
)
from tests.support import records

SCHEMAS = {
    "staged_transactions": DELIVERY_SCHEMA,
    "staged_currencies": RATE_SCHEMA,
    "bucket_objects": StructType([LINE_SCHEMA["file_name"]]).add(
        "last_modified", TimestampNTZType()
    ),
    "bucket_lines": StructType([*LINE_SCHEMA]).add("line_id", LongType()),
    "loaded_files": StructType([LINE_SCHEMA["file_name"], LOADED_AT]),
    "topic_messages": MESSAGE_SCHEMA,
    "mart_requests": (
        StructType()
        .add("request_id", LongType())
        .add("sdate", StringType())
        .add("edate", StringType())
    ),
}

DAYS = [
    "2022-03-13",
    "2022-09-30",
    "2022-10-01",
    "2022-10-02",
    "2022-10-17",
    "2022-10-31",
]
OUT_OF_RANGE_DAYS = [
    "0001-01-01",
    "1582-10-10",
    "1969-12-31",
    "2000-10-01",
    "9999-12-31",
]
TIMES_OF_DAY = [
    "00:00:00",
    "00:00:30.5",
    "00:01:00",
    "02:30:00",
    "12:00:00",
    "23:59:59.999",
]
CURRENCY_CODES = ["420", "410", "415", "430", "USD"]
# The last two strings sort differently in code point order and UTF-16 order.
EDGE_CASE_STRINGS = [None, "", " ", "Done", "done ", "e\u0301", "\uff5e", "\U0001f600"]
EDGE_CASE_AMOUNTS = [None, "0.00", "9999999999999999.99", "-9999999999999999.99"]
FILE_NAMES = [
    "batch_2.csv",
    "batch_10.csv",
    "batch 007 [copy]+%.csv",
    "batch_99999999999999999999.csv",
    "BATCH_3.csv",
    "currencies.csv",
    "currencies_9.csv",
    "currencies_batch_10.csv",
    "notes.txt",
]
EDGE_CASE_CSV_FIELDS = [
    "",
    " 1",
    "1e3",
    "+1",
    "1.",
    '"x"',
    "9" * 19,
    "0.005",
    "2022-02-30",
    "a,b",
    "x" * 129,
]
EDGE_CASE_JSON_VALUES = [
    None,
    "null",
    "true",
    "7",
    '"7"',
    "[]",
    "{}",
    "0.005",
    "9" * 19,
    '"2022-10-01"',
]
EDGE_CASE_MESSAGE_VALUES = [
    None,
    b"",
    b"null",
    b"[]",
    b"\xff{}",
    b"{}",
    b'{"object_type":"CURRENCY"}',
]


class _RandomRecordGenerator:
    def __init__(self, seed, out_of_range_days):
        self.random = random.Random(seed)
        self._wrong_days = out_of_range_days

    def one(self, typical_values, edge_cases=(None,), share=0.08):
        return self.random.choice(
            edge_cases if self.random.random() < share else typical_values
        )

    def time(self, out_of_range_days=None):
        return f"{self.one(DAYS, out_of_range_days or self._wrong_days)} {self.random.choice(TIMES_OF_DAY)}"

    def arrival(self):
        hours = self.random.choice([0, 1, 12, 24, 48, 49])
        return datetime.fromisoformat(self.random.choice(DAYS)) + timedelta(hours=hours)

    def payment(self):
        account_choices = [-1, 1, 2, 3], [None, -2, 2**63 - 1, -(2**63)]
        return {
            "operation_id": self.one(
                [records.uuid(i) for i in range(150)],
                [None, "", records.uuid().upper(), "\u00c9", "\u00e9", "x" * 37],
            ),
            "account_number_from": self.one(*account_choices),
            "account_number_to": self.one(*account_choices),
            "currency_code": self.one(
                CURRENCY_CODES, [*EDGE_CASE_STRINGS, "usd", "0420"]
            ),
            "country": self.one(["varelia"], [*EDGE_CASE_STRINGS, "\U0001f600" * 128]),
            "status": self.one(
                ["queued", "processing", "declined", *["done"] * 5], EDGE_CASE_STRINGS
            ),
            "transaction_type": self.one(["fee"], EDGE_CASE_STRINGS),
            "amount": self.one(
                ["0.01", "10.00", "10.00", "-33.35"], EDGE_CASE_AMOUNTS, 0.03
            ),
            "transaction_dt": self.one([self.time()], share=0.03),
            "loaded_at": self.arrival(),
        }

    def rate(self):
        divisor = self.one(
            ["0.01", "0.64", "2.00", "3.00", "999.99"], [None, "0.00", "-1.28"], 0.2
        )
        target_currency = self.random.choice([*CURRENCY_CODES, "420"])
        timestamp = self.one(DAYS, [self.time(DAYS)], 0.3)
        return records.rate(
            self.random.choice(CURRENCY_CODES),
            target_currency,
            divisor,
            datetime.fromisoformat(timestamp),
        )

    def damaged(self, fields, edge_cases):
        key = self.random.choice(list(fields))
        return fields | {key: self.one([fields[key]], edge_cases, 0.25)}

    def line(self, file_name, payments):
        if "currencies" in file_name:
            timestamp, currency_code, target_currency, divisor = self.rate().values()
            fields = [currency_code, target_currency, timestamp, divisor]
        else:
            row = self.random.choice(payments)
            fields = [row[name] for name in TRANSACTION.names]
        fields = self.damaged(dict(enumerate(fields)), EDGE_CASE_CSV_FIELDS).values()
        return self.one(
            [",".join("" if field is None else str(field) for field in fields)],
            [""],
            0.02,
        )

    def message(self, payments):
        if self.random.random() < 0.3:
            object_type = "CURRENCY"
            decimal_field = "currency_with_div"
            to_json = records.rate_json
            fields = self.rate()
            fields[decimal_field] = fields.pop("currency_code_div")
        else:
            object_type = "TRANSACTION"
            decimal_field = "amount"
            to_json = records.payment_json
            fields = self.random.choice(payments)
        json_fields = {
            name: json.dumps(value, default=str) for name, value in fields.items()
        }
        payload = to_json(
            **self.damaged(
                json_fields | {decimal_field: fields[decimal_field]},
                EDGE_CASE_JSON_VALUES,
            )
        )
        object_type = self.one(
            [object_type], [object_type.lower(), "OTHER", None], 0.05
        )
        value = records.encode_envelope(
            object_type, payload, nested=self.random.random() < 0.3
        )
        return self.one(
            [value], [*EDGE_CASE_MESSAGE_VALUES, value[:-1], value + b"}"], 0.05
        )


def _rows(generator):
    payments = [generator.payment() for _ in range(900)]
    corrections = [
        row | {"amount": "7.00", "loaded_at": generator.arrival()}
        for row in payments[:40]
    ]
    rates_by_key = {
        tuple(row.values())[:3]: row for row in (generator.rate() for _ in range(130))
    }
    line_file_names = generator.random.choices(FILE_NAMES, k=700)
    request_dates = [
        *DAYS[1:4],
        "0001-01-01",
        "9999-12-31",
        None,
        "",
        "2022-02-30",
        "2022-10-1",
    ]
    return {
        "staged_transactions": [*payments, *payments[:80], *corrections],
        "staged_currencies": rates_by_key.values(),
        "bucket_objects": [
            {"file_name": name, "last_modified": DAYS[2 if i % 3 else 5]}
            for i, name in enumerate([*FILE_NAMES, "empty_batch.csv"])
        ],
        "bucket_lines": [
            {
                "line_id": 3 * i,
                "file_name": name,
                "line_text": generator.line(name, payments[:200]),
            }
            for i, name in enumerate(line_file_names)
        ],
        "loaded_files": [
            {"file_name": name, "loaded_at": DAYS[1]}
            for name in ("batch_2.csv", "Batch_10.csv", "gone.csv")
        ],
        "topic_messages": [
            records.kafka_record(
                2 * i, generator.message(payments[:200]), i % 3, generator.arrival()
            )
            for i in range(700)
        ],
        "mart_requests": [
            {
                "request_id": i,
                "sdate": generator.one(request_dates),
                "edate": generator.one(request_dates),
            }
            for i in range(60)
        ],
    }


def write_tables(folder, rows_by_table):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            records.to_arrow_table(rows_by_table.get(name, ()), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder, seed=0, out_of_range_days=OUT_OF_RANGE_DAYS):
    return write_tables(folder, _rows(_RandomRecordGenerator(seed, out_of_range_days)))


def write_empty_tables(folder):
    return write_tables(folder, {})
