"""Parse CSV lines into typed rows, with a rejection reason for every invalid line.

Fields are split at every comma, without quoting or trimming, and an empty field is null. Lines
are split manually because Spark's CSV reader skips empty lines, tolerates malformed values and
cannot report which rule a line violated. The first matching reason is reported:

* ``field_count``: the line has more or fewer fields than the schema.
* ``missing_key``: a required field is empty.
* ``bad_value``: a UUID, number or timestamp is malformed or out of range; includes header lines.
* ``too_long``: a string exceeds its declared length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, nullif, size, split, when
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from paytally.functions import parsing
from paytally.functions.conditions import (
    any_of,
    exceeds_max_length,
    first_matching_label,
)
from paytally.functions.file_names import load_seq, route
from paytally.functions.ordering import SortKeys, nulls_last
from paytally.operators.rows import with_computed
from paytally.schemas import (
    CURRENCIES,
    CURRENCY_PAIR,
    RATE_SCHEMA,
    TRANSACTION,
    TRANSACTIONS,
    fields,
)

# Line schema for each route. Rate files use a different column order from their table.
LINE_SCHEMAS = {
    TRANSACTIONS: TRANSACTION,
    CURRENCIES: StructType(
        fields(RATE_SCHEMA, *CURRENCY_PAIR, "date_update", "currency_code_div")
    ),
}


def _parse_field(text: Column, field: StructField) -> Column:
    match field.dataType:
        case LongType():
            return parsing.parse_integer(text)
        case DecimalType():
            return parsing.parse_decimal(text, field.dataType)
        case TimestampNTZType():
            return parsing.parse_time(text, parsing.FILE_TIMESTAMP_PATTERN)
    return parsing.parse_uuid(text) if field.name == "operation_id" else text


def validate_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse and validate the lines of files routed to a staging table. Supports streaming input.

    Expects ``file_name`` and ``line_text``. Adds ``route``, the schema's fields and ``reason``.
    Only rejected lines keep their raw text.
    """
    schema = LINE_SCHEMAS[table]
    raw = {
        name: nullif(get("cells", i), lit("")) for i, name in enumerate(schema.names)
    }
    parsed = (
        lines.filter(route() == table)
        .withColumn("cells", split("line_text", ","))
        .withColumns(
            {field.name: _parse_field(raw[field.name], field) for field in schema}
        )
    )
    reason = first_matching_label(
        field_count=size("cells") != len(schema),
        missing_key=any_of(
            raw[field.name].isNull() for field in schema if not field.nullable
        ),
        bad_value=any_of(
            col(name).isNull() & text.isNotNull() for name, text in raw.items()
        ),
        too_long=exceeds_max_length(schema),
    )
    output_cols = {name: col(name) for name in schema.names} | {"reason": reason}
    rejected_text = when(col("reason").isNotNull(), col("line_text"))
    validated = with_computed(parsed, lines.columns, output_cols)
    return validated.withColumns({"line_text": rejected_text, "route": lit(table)})


def rate_line_order() -> SortKeys:
    """Return the sort keys for deduplicating rate lines: file load order, then lowest rate."""
    return [load_seq(), "file_name", *nulls_last("currency_code_div")]
