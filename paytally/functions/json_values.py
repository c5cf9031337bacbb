"""Strict parsers for JSON documents and their numeric values.

Spark's parser converts some numbers to doubles, losing their original representation. The rare
documents where this may matter are reparsed with ``mark_numbers``, which preserves every digit.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    left,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    StringType,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Sentinel field name and number delimiter, randomized so that producers cannot forge it.
_NUMBER_MARKER = f"m{secrets.token_hex(6)}"

# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,\]}])"
)


def parse_fields(text: Column, schema: StructType) -> Column:
    """Parse the schema's fields from a string already known to be a JSON object."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_document(text: Column, schema: StructType) -> Column:
    """Parse a string that should be exactly one JSON object; ``sole_object`` unwraps the result.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the input as
    the first item of a two-element array forces the parser to validate the whole string.
    """
    element = StructType([*schema]).add(_NUMBER_MARKER, BooleanType())
    wrapper = (
        StructType()
        .add(_NUMBER_MARKER, ArrayType(element))
        .add("unreadable", StringType())
    )
    prefix = lit(f'{{"{_NUMBER_MARKER}":[')
    suffix = lit(f',{{"{_NUMBER_MARKER}":true}}]}}')
    return parse_fields(concat(prefix, text, suffix), wrapper)


def sole_object(document: Column) -> Column:
    """Unwrap a ``parse_document`` result, returning null unless it held exactly one object."""
    elements = document[_NUMBER_MARKER]
    is_valid = document["unreadable"].isNull() & get(elements, 1)[_NUMBER_MARKER]
    return when(is_valid, get(elements, 0).dropFields(_NUMBER_MARKER))


def is_present(value: Column) -> Column:
    """Check whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def json_integer(value: Column) -> Column:
    """Cast a 64-bit integer variant to long; any other value, such as 7.0 or "7", becomes null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_decimal(value: Column, decimal_type: DecimalType) -> Column:
    """Round an exact numeric variant to ``decimal_type``; any other value becomes null.

    Variants store numbers with an exponent or more than 38 digits as doubles, which are inexact.
    """
    is_exact = substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL"
    )
    return when(is_exact, to_json(value).try_cast(decimal_type))


def may_have_normalized_number(text: Column) -> Column:
    """Check whether a value parsed as a string may contain a number reformatted by the parser."""
    return text.contains(".") | (text == "0") | left(text, lit(1)).isin("[", "{", '"')


def mark_numbers(text: Column) -> Column:
    """Rewrite each JSON number as a string wrapped in markers that producers cannot forge."""
    return regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"')


def unmark_numbers(marked: Column) -> Column:
    """Undo ``mark_numbers`` on a value parsed as a string.

    Returns the contents of a JSON string, or the JSON text of any other value.
    """
    return regexp_replace(marked, f'"?{_NUMBER_MARKER}"?', "")


def _extract_number_text(marked: Column) -> Column:
    return when(marked.startswith(_NUMBER_MARKER), unmark_numbers(marked))


def marked_integer(marked: Column) -> Column:
    """Like ``json_integer``, but for a value parsed as a string after ``mark_numbers``."""
    return _extract_number_text(marked).try_cast("long")


def marked_decimal(marked: Column, decimal_type: DecimalType) -> Column:
    """Round a marked number's original digits to ``decimal_type``, returning null on overflow."""
    # Extreme exponents take unbounded time to expand, so check the magnitude before casting.
    magnitude = F.abs(_extract_number_text(marked).try_cast("double"))
    underflow = when(
        magnitude < 10.0 ** -(decimal_type.scale + 1), lit(0).cast(decimal_type)
    )
    return underflow.when(
        magnitude < 10.0**decimal_type.precision,
        _extract_number_text(marked).try_cast(decimal_type),
    )
