"""Strict JSON parsing for string columns."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    length,
    lit,
    regexp_replace,
    size,
    split,
    substring,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "_end"
_MEMBERS_SCHEMA = MapType(StringType(), StringType())

# JSON type by the first character of a value from :func:`parse_object_members`. Anything else is a number.
_TYPE_BY_FIRST_CHARACTER = {
    "'": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_KEY_PATTERN = r'"(?:[^"\\]++|\\.)*+"(?=\s*+:)'
_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_PLAIN_NUMBER_PATTERN = r"(?:0|[1-9]\d*+)(?:\.\d++)?(?=[\s,}\]])"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=[\s,}])"
# \G anchors each match to the end of the previous one, so no match can start inside a string.
_NEXT_VALUE_PATTERN = rf'\G((?:[^"\d]++|{_KEY_PATTERN})*+)(?:("){_STRING_CONTENT_PATTERN}"|{_PLAIN_NUMBER_PATTERN})'
_NEXT_STRING_PATTERN = rf'\G((?:[^"]++|{_KEY_PATTERN})*+")({_STRING_CONTENT_PATTERN}")'


def mask_json_values(text: Column | str) -> Column:
    """Replace string values with "0" and numbers with 0, stopping at the first malformed or unsupported value.

    Keys, types and validity are preserved, so documents with the same structure become equal.
    """
    return regexp_replace(text, _NEXT_VALUE_PATTERN, r"$1$2\0$2")


def _parse_single_object(
    text: Column | str, prepared_text: Column | str, schema: StructType | MapType
) -> Column:
    """Parse ``prepared_text``, the preprocessed form of ``text``, if it is exactly one JSON object.

    ``schema`` must accept the ``_END_SENTINEL`` key.
    """
    # from_json ignores content after the first value. Wrapping it in an array forces the parser to continue, and it
    # reaches the sentinel only if there is no trailing content. The input can't forge the sentinel: it is its own hash.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), prepared_text, lit(f',{{"{_END_SENTINEL}":"'), sentinel, lit('"}]')
    )
    values = from_json(wrapped, ArrayType(schema), STRICT_JSON_OPTIONS)
    is_single_object = (size(values) == 2) & (get(values, 1)[_END_SENTINEL] == sentinel)
    return get(values, when(is_single_object, 0))


def _iter_string_keys(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_keys(field.dataType)
        elif isinstance(field.dataType, StringType):
            yield re.escape(field.name)


def quote_numbers(text: Column | str, schema: StructType) -> Column:
    """Quote numeric values in fields that ``schema`` declares as strings.

    This preserves the original digits, which Spark would otherwise convert through a double.
    """
    keys = "|".join(_iter_string_keys(schema))
    return regexp_replace(
        text, rf'("(?:{keys})"\s*+:\s*+)({_NUMBER_PATTERN})', '$1"$2"'
    )


def parse_json_object(text: Column | str, schema: StructType) -> Column:
    """Parse a string containing exactly one JSON object. Return null for any other input."""
    schema_with_sentinel = StructType(
        [*schema, StructField(_END_SENTINEL, StringType())]
    )
    return _parse_single_object(
        text, quote_numbers(text, schema), schema_with_sentinel
    ).dropFields(_END_SENTINEL)


def extract_simple_json_values(text: Column | str, keys: Sequence[str]) -> Column:
    """Extract values by regex, without a JSON parser, from a flat object with only ``keys`` and no escapes.

    Use :func:`is_simple_json` to check whether the text matched and :func:`get_simple_json_value` to read a value.
    """
    value_pattern = rf'("[^"\\\x00-\x1f]*+"|{_NUMBER_PATTERN}|null)'
    member_pattern = "|".join(f'{re.escape(key)}": ?+{value_pattern}' for key in keys)
    object_pattern = (
        rf'\A(?:\{{(?:"(?:{member_pattern})(?:, ?+(?=")|(?=\}})))*+(\}}\z)|(?s:.*+))'
    )
    replacement = "\t".join(
        f"${group_index}" for group_index in range(1, len(keys) + 2)
    )
    return split(regexp_replace(text, object_pattern, replacement), "\t")


def is_simple_json(values: Column) -> Column:
    return try_element_at(values, lit(-1)) == "}"


def get_simple_json_value(values: Column, index: int) -> Column:
    """Return the value of the key at ``index`` as a string, or null if it is missing or JSON null."""
    raw_value = get(values, index)
    unquoted = substring(raw_value, 2, length(raw_value) - 2)
    return when(raw_value.startswith('"'), unquoted).when(
        ~raw_value.isin("", "null"), raw_value
    )


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one valid JSON object. The result is never null."""
    return _parse_single_object(
        text, text, StructType([StructField(_END_SENTINEL, StringType())])
    ).isNotNull()


def parse_object_members(text: Column | str) -> Column:
    """Parse a JSON object into a map of top-level keys to values as text, prefixing string values with '."""
    return _parse_single_object(
        text, regexp_replace(text, _NEXT_STRING_PATTERN, "$1'$2"), _MEMBERS_SCHEMA
    )


def parse_nested_members(value: Column) -> Column:
    """Parse a value from :func:`parse_object_members` into a member map, or null if it is not an object."""
    return when(value.startswith("{"), from_json(value, _MEMBERS_SCHEMA))


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a member's value: string, number, boolean, object, array or null."""
    first_char = substring(coalesce(value, lit("null")), 1, 1)
    type_map = create_map(
        *[lit(x) for pair in _TYPE_BY_FIRST_CHARACTER.items() for x in pair]
    )
    return coalesce(try_element_at(type_map, first_char), lit("number"))
