"""Typed accessors for JSON values parsed into Spark variants."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    try_element_at,
    when,
)

# Spark parses integers that overflow a bigint like fractional numbers and rounds the longest. To
# preserve them, they are quoted before parsing and prefixed with this Unicode noncharacter marker.
_INTEGER_MARKER = "\ufdd0integer:"
_LONG_INTEGER_PATTERN = r"(?<![\w.+-])-?[1-9]\d{18,}+(?=\s*+(?:[,\]}]|\z))"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_LONG_INTEGER_PATTERN = rf'\G((?:{_STRING_PATTERN}|(?!{_LONG_INTEGER_PATTERN})[^"])*+)({_LONG_INTEGER_PATTERN})'

# Variant schema prefix -> JSON type name. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def preserve_long_integers(body: Column) -> Column:
    """Quote and mark long integers in JSON text so the accessors below read them losslessly."""
    marked = regexp_replace(
        body, _NEXT_LONG_INTEGER_PATTERN, f'$1"{_INTEGER_MARKER}$2"'
    )
    return when(body.rlike(r"\d{19}"), marked).otherwise(body)


def json_text(value: Column) -> Column:
    """Return a JSON string or integer as a string, or null for any other value."""
    is_text = schema_of_variant(value).isin("STRING", "BIGINT")
    return when(is_text, replace(value.try_cast("string"), lit(_INTEGER_MARKER)))


def json_integer(value: Column) -> Column:
    """Return a JSON integer as a bigint; null on overflow or other types, even numeric strings."""
    native_integer = when(
        schema_of_variant(value) == "BIGINT", value.try_cast("bigint")
    )
    return native_integer.when(
        _is_long_integer(value), json_text(value).try_cast("bigint")
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name of a value."""
    type_names = create_map(
        *(lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    outer_type = substring_index(schema_of_variant(value), "<", 1)
    type_name = coalesce(try_element_at(type_names, outer_type), lit("number"))
    return when(_is_long_integer(value), "number").otherwise(type_name)


def _is_long_integer(value: Column) -> Column:
    return value.try_cast("string").startswith(_INTEGER_MARKER)
