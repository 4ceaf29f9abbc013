"""Strict parsing and serialization of JSON objects."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from enum import Flag, auto

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Marks content inserted into a line. Randomized to avoid collisions with the input.
_SENTINEL = f"_{uuid.uuid4().hex}"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches the opening quote of a string value whose content starts like another JSON type.
_AMBIGUOUS_STRING_PATTERN = r':[ \t\r\n]*+"(?=[-0-9tf{\[\\])'


class JsonType(Flag):
    """JSON value types. `INTEGER` covers 64-bit integers with no fraction or exponent."""

    STRING = auto()
    INTEGER = auto()
    OTHER_NUMBER = auto()
    BOOLEAN = auto()
    ARRAY = auto()
    OBJECT = auto()


def parse_with_envelope(line: Column, schema: StructType | MapType) -> Column:
    """Wrap a line in an envelope and parse it. Extract the result with `unwrap_single_object`.

    Spark's parser stops after the first value, so it would accept two concatenated records and
    silently drop the second. The envelope holds an array of the line and a sentinel object, which
    is parsed as the second element only if the line is exactly one complete value.
    """
    is_map = isinstance(schema, MapType)
    element_schema = (
        schema if is_map else StructType([*schema]).add(_SENTINEL, "string")
    )
    envelope_schema = (
        StructType().add(_SENTINEL, ArrayType(element_schema)).add("_error", "string")
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), line, lit(f',{{"{_SENTINEL}":"end"}}]}}')
    )
    return from_json(
        wrapped,
        envelope_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_error"},
    )


def unwrap_single_object(envelope: Column) -> Column:
    """Return the parsed line if it was exactly one JSON object, otherwise null."""
    values = envelope[_SENTINEL]
    is_valid = envelope["_error"].isNull() & get(values, 1)[_SENTINEL].isNotNull()
    return when(is_valid, get(values, 0))


def quote_numbers(line: Column, field_names: Iterable[str]) -> Column:
    """Quote numbers in the given fields so the parser does not reformat them (1.10 to 1.1).

    `unquote_numbers` reverses this, including inside nested values.
    """
    pattern = rf'("(?:{"|".join(map(re.escape, field_names))})"[ \t\r\n]*+:[ \t\r\n]*+)({_NUMBER_PATTERN})'
    return regexp_replace(line, pattern, f'$1"{_SENTINEL}$2"')


def unquote_numbers(value: Column) -> Column:
    restored = regexp_replace(value, rf'\A{_SENTINEL}|"{_SENTINEL}([^"]*+)"', "$1")
    return when(value.contains(_SENTINEL), restored).otherwise(value)


def prefix_ambiguous_strings(line: Column) -> Column:
    """Prepend a letter to string values that would look like another type when parsed as text.

    This distinguishes "12" from 12, so a value's type can be inferred from its first character.
    """
    return regexp_replace(line, _AMBIGUOUS_STRING_PATTERN, "$0s")


def infer_json_type(value: Column) -> Column:
    """Return the numeric `JsonType` of a value parsed as text, or null for null input.

    The source line must have been processed by `prefix_ambiguous_strings`.
    """
    first_char = F.ascii(value)
    # Spark renders a number that overflows a double as "Infinity", including the quotes.
    is_number = first_char.between(ord("0"), ord("9")) | first_char.isin(
        ord("-"), ord('"')
    )
    is_integer = ~value.contains(".") & value.try_cast("long").isNotNull()
    return (
        when(
            is_number,
            when(is_integer, JsonType.INTEGER.value).otherwise(
                JsonType.OTHER_NUMBER.value
            ),
        )
        .when(first_char.isin(ord("t"), ord("f")), JsonType.BOOLEAN.value)
        .when(first_char == ord("["), JsonType.ARRAY.value)
        .when(first_char == ord("{"), JsonType.OBJECT.value)
        .when(value.isNotNull(), JsonType.STRING.value)
    )


def to_json_record(columns: Iterable[str], aliases: Mapping[str, str]) -> Column:
    """Serialize columns as one JSON line, keeping null fields and leaving accents unescaped."""
    fields = [
        col(name).alias(aliases[name]) if name in aliases else name for name in columns
    ]
    return to_json(struct(*fields), _LOSSLESS_JSON_OPTIONS)
