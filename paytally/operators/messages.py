"""Parse topic messages into typed rows, with a rejection reason for each invalid message.

A message is a UTF-8 JSON envelope whose payload is a JSON object, or a string that holds one.
All operators support both batch and streaming DataFrames. The first matching rejection reason
is reported:

* ``bad_envelope``: the value is null or not a UTF-8 JSON object.
* ``unknown_type``: ``object_type`` is neither 'TRANSACTION' nor 'CURRENCY'.
* ``bad_payload``: the payload is missing or not an object.
* ``missing_key``: a required field is missing or JSON null.
* ``bad_field``: a field violates its format, type, range or length constraint.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    regexp_replace,
    struct,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
    VariantType,
)

from paytally.functions import json_values
from paytally.functions.conditions import any_of, first_matching_label
from paytally.functions.parsing import MESSAGE_TIMESTAMP_PATTERN, parse_time
from paytally.operators.rows import with_computed
from paytally.schemas import (
    DELIVERY_ORDER,
    DIVISOR_TYPE,
    MESSAGE_KEY,
    RATE_SCHEMA,
    TRANSACTION,
    max_length,
)

TRANSACTION_MESSAGE = "TRANSACTION"
RATE_MESSAGE = "CURRENCY"

ENVELOPE_SCHEMA = (
    StructType()
    .add("object_id", StringType())
    .add("object_type", StringType())
    .add("sent_dttm", StringType())
    .add("payload", StringType())
)

RATE_PAYLOAD_SCHEMA = (
    StructType()
    .add("date_update", TimestampNTZType(), nullable=False)
    .add("currency_code", VarcharType(3))
    .add("currency_code_with", VarcharType(3))
    .add("currency_with_div", DIVISOR_TYPE)
)

PAYLOAD_SCHEMAS = {TRANSACTION_MESSAGE: TRANSACTION, RATE_MESSAGE: RATE_PAYLOAD_SCHEMA}

# Parse the fields of both payload types in one pass. Numeric fields are read as variants to
# preserve their JSON type; in other fields, non-string values are returned as JSON text.
_FIELDS = {field.name: field for schema in PAYLOAD_SCHEMAS.values() for field in schema}
_NUMERIC_FIELDS = [
    name for name, field in _FIELDS.items() if isinstance(field.dataType, NumericType)
]
_TEXT_FIELDS = [name for name, field in _FIELDS.items() if max_length(field)]
_RAW_PAYLOAD_SCHEMA = StructType(
    [
        StructField(name, VariantType() if name in _NUMERIC_FIELDS else StringType())
        for name in _FIELDS
    ]
)
_NESTED_ENVELOPE_SCHEMA = (
    StructType().add("object_type", StringType()).add("payload", _RAW_PAYLOAD_SCHEMA)
)
_MARKED_PAYLOAD_SCHEMA = StructType(
    [StructField(name, StringType()) for name in _FIELDS]
)


def _text() -> Column:
    return col("msg_value").cast("string")


def _with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    # Parse in a separate step, since unpacking references the parsed document several times.
    parsed = df.withColumn(name, json_values.parse_document(text, schema))
    return parsed.withColumn(name, json_values.sole_object(col(name)))


def _parse_marked_envelope() -> Column:
    return json_values.parse_fields(json_values.mark_numbers(_text()), ENVELOPE_SCHEMA)


def _with_raw_payload(messages: DataFrame) -> DataFrame:
    """Add ``has_envelope``, ``object_type`` and the ``raw`` payload.

    A message with a nested payload is parsed just once.
    """
    text = try_validate_utf8(_text())
    is_quoted = col("is_quoted")
    looks_quoted = _text().contains('"payload"') & ~_text().rlike(r'"payload"\s*:\s*\{')
    df = messages.withColumn("is_quoted", looks_quoted)
    df = _with_json_object(
        df, "nesting", when(~is_quoted, text), _NESTED_ENVELOPE_SCHEMA
    )
    df = _with_json_object(
        df, "envelope", when(col("nesting").isNull(), text), ENVELOPE_SCHEMA
    )
    df = _with_json_object(
        df, "quoted", when(is_quoted, col("envelope.payload")), _RAW_PAYLOAD_SCHEMA
    )
    return df.select(
        *messages.columns,
        (col("nesting").isNotNull() | col("envelope").isNotNull()).alias(
            "has_envelope"
        ),
        coalesce("nesting.object_type", "envelope.object_type").alias("object_type"),
        coalesce("nesting.payload", "quoted").alias("raw"),
    )


def _build_payload_struct(
    values: Mapping[str, Column], parse_errors: Mapping[str, Column]
) -> Column:
    error_flags = [flag.alias(f"bad_{name}") for name, flag in parse_errors.items()]
    return struct(*[values[name].alias(name) for name in _FIELDS], *error_flags)


def _parse_number_fast(field: StructField) -> Column:
    raw = col(f"raw.{field.name}")
    if isinstance(field.dataType, DecimalType):
        return json_values.json_decimal(raw, field.dataType)
    return json_values.json_integer(raw)


def _parse_value_exact(marked: Column, field: StructField) -> Column:
    match field.dataType:
        case LongType():
            return json_values.marked_integer(marked)
        case DecimalType():
            return json_values.marked_decimal(marked, field.dataType)
    return json_values.unmark_numbers(marked)


def _parse_payload_exact() -> Column:
    def parse_marked_payload(marked: Column) -> Column:
        values = {
            name: _parse_value_exact(marked[name], field)
            for name, field in _FIELDS.items()
        }
        parse_errors = {
            name: marked[name].isNotNull() & values[name].isNull()
            for name in _NUMERIC_FIELDS
        }
        return when(marked.isNotNull(), _build_payload_struct(values, parse_errors))

    payload = json_values.mark_numbers(_parse_marked_envelope()["payload"])
    # Higher-order functions evaluate each result once and keep this rare path out of codegen.
    document = array(json_values.parse_document(payload, _MARKED_PAYLOAD_SCHEMA))
    return transform(
        transform(document, json_values.sole_object), parse_marked_payload
    )[0]


def _with_parsed_payload(df: DataFrame) -> DataFrame:
    """Add ``read``: the payload's strings and typed numbers, with a parse error flag per number.

    If the fast parse may be inaccurate, reparse the message preserving its numeric literals.
    """
    raw = {name: col(f"raw.{name}") for name in _FIELDS}
    numeric_cols = {name: col(name) for name in _NUMERIC_FIELDS}
    reparse_conditions = [
        col("raw").isNull(),
        *[
            numeric_cols[name].isNull() & json_values.is_present(raw[name])
            for name in _NUMERIC_FIELDS
        ],
        *[json_values.may_have_normalized_number(raw[name]) for name in _TEXT_FIELDS],
    ]
    fast_payload = _build_payload_struct(
        raw | numeric_cols, dict.fromkeys(_NUMERIC_FIELDS, lit(False))
    )
    payload = when(
        col("has_envelope") & any_of(reparse_conditions), _parse_payload_exact()
    ).otherwise(fast_payload)
    typed = df.withColumns(
        {name: _parse_number_fast(_FIELDS[name]) for name in _NUMERIC_FIELDS}
    )
    return typed.withColumn("read", payload)


def _parse_field(field: StructField) -> Column:
    value = col(f"read.{field.name}")
    if max_length(field):
        return when(length(value) <= max_length(field), value)
    return (
        value
        if field.name in _NUMERIC_FIELDS
        else parse_time(value, MESSAGE_TIMESTAMP_PATTERN)
    )


def _is_invalid_field(name: str) -> Column:
    if name in _NUMERIC_FIELDS:
        return col(f"read.bad_{name}")
    return col(name).isNull() & col(f"read.{name}").isNotNull()


def _payload_rejection_reason(schema: StructType) -> Column:
    required_fields = [field.name for field in schema if not field.nullable]
    return first_matching_label(
        bad_payload=col("read").isNull(),
        missing_key=any_of(col(f"read.{name}").isNull() for name in required_fields),
        bad_field=any_of(map(_is_invalid_field, schema.names)),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate every message.

    Return the message columns, ``object_type``, the fields of both staging tables and ``reason``.
    Unparseable fields are null. Only rejected messages keep their key and value bytes.
    """
    parsed = _with_parsed_payload(_with_raw_payload(messages))
    parsed = parsed.withColumns(
        {name: _parse_field(field) for name, field in _FIELDS.items()}
    )

    object_type = col("object_type")
    reason = when(~col("has_envelope"), "bad_envelope")
    for message_type, schema in PAYLOAD_SCHEMAS.items():
        reason = reason.when(
            object_type == message_type, _payload_rejection_reason(schema)
        )
    with_reason = parsed.withColumn("reason", reason.otherwise("unknown_type"))

    is_rejected = col("reason").isNotNull()
    output_cols = {
        **{name: when(is_rejected, col(name)) for name in ("msg_key", "msg_value")},
        "object_type": object_type,
        **{name: col(name) for name in [*_FIELDS, "reason"]},
    }
    validated = with_computed(with_reason, DELIVERY_ORDER, output_cols)
    return validated.withColumnRenamed("currency_with_div", "currency_code_div")


def is_valid(message_type: str) -> Column:
    """Return a predicate matching messages of the given ``object_type`` that passed validation."""
    return (col("object_type") == message_type) & col("reason").isNull()


def select_valid_transactions(validated: DataFrame) -> DataFrame:
    """Return valid transaction messages with their topic positions, including duplicates."""
    return validated.filter(is_valid(TRANSACTION_MESSAGE)).select(
        *DELIVERY_ORDER, *TRANSACTION.names
    )


def select_valid_rates(validated: DataFrame) -> DataFrame:
    """Return valid rate messages with their topic positions, including duplicate keys."""
    return validated.filter(is_valid(RATE_MESSAGE)).select(
        *DELIVERY_ORDER, *RATE_SCHEMA.names
    )


def may_contain_words(*words: str) -> Column:
    """Check whether a raw message may contain any of ``words`` (ASCII letters), without parsing it.

    JSON encodes such a word either literally or with ASCII escapes, even in a quoted payload.
    """
    return any_of(_text().contains(substring) for substring in (*words, r"\u00"))


def parse_rate_messages(messages: DataFrame) -> DataFrame:
    """Extract valid rates from raw messages, for jobs that only need rates.

    A rate message contains its type either literally or with escaped letters, so a substring
    prefilter avoids parsing the transaction messages that make up most of the topic.
    """
    may_be_rate = any_of(
        _text().contains(substring) for substring in (RATE_MESSAGE, r"\u004", r"\u005")
    )
    return select_valid_rates(validate_messages(messages.filter(may_be_rate)))


def select_transactions_lenient(validated: DataFrame) -> DataFrame:
    """Return all transaction messages, valid or not, with nulls for unparseable fields."""
    is_transaction = col("object_type") == TRANSACTION_MESSAGE
    return validated.filter(is_transaction).select(*DELIVERY_ORDER, *TRANSACTION.names)


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Return every parseable envelope, regardless of message type. Payloads are not parsed."""
    parsed = _with_json_object(
        messages, "envelope", try_validate_utf8(_text()), ENVELOPE_SCHEMA
    )

    def get_original_value(name: str) -> Column:
        value = col("envelope")[name]
        reparsed = json_values.unmark_numbers(_parse_marked_envelope()[name])
        return when(json_values.may_have_normalized_number(value), reparsed).otherwise(
            value
        )

    columns = {name: get_original_value(name) for name in ("object_id", "object_type")}
    decoded = with_computed(
        parsed, DELIVERY_ORDER, columns | {"envelope": col("envelope")}
    )
    return decoded.filter(col("envelope").isNotNull()).select(
        *MESSAGE_KEY,
        "msg_time",
        *columns,
        parse_time(col("envelope.sent_dttm"), MESSAGE_TIMESTAMP_PATTERN).alias(
            "sent_dttm"
        ),
        col("envelope.payload").isNotNull().alias("has_payload"),
    )


def with_upper_case_type(value: Column) -> Column:
    """Uppercase known ``object_type`` values to repair messages produced with the wrong case."""
    text = try_validate_utf8(value.cast("string"))
    for message_type in PAYLOAD_SCHEMAS:
        text = regexp_replace(
            text, rf'("object_type"\s*:\s*)"(?i:{message_type})"', f'$1"{message_type}"'
        )
    return text.cast("binary")


def summarize_topic_partitions(validated: DataFrame) -> DataFrame:
    """Return the offset range and message counts by validation outcome for each topic partition."""
    return validated.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("messages_read"),
        count_if(is_valid(TRANSACTION_MESSAGE)).alias("transactions_landed"),
        count_if(is_valid(RATE_MESSAGE)).alias("currencies_landed"),
        count("reason").alias("quarantined"),
    )
