"""The CSV dialect used by the exports: unquoted fields with backslash escaping.

Spark's CSV source only supports escapes inside quotes, so records are formatted and parsed here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_FIELD_PATTERN = r"(?s)\G((?:[^,\\]++|\\.)*+),"
_COMPLETE_ESCAPES_PATTERN = r"(?s)\A(?:[^\\]++|\\.)*+\z"

# Characters to escape. The backslash must come first to avoid double escaping.
_ESCAPED_CHARS = "\\,\n\r\ufeff"


def escape(text: Column) -> Column:
    """Escape backslashes, commas and line breaks, allowing a record to span multiple lines.

    Byte order marks are also escaped, since readers strip one at the start of a file.
    """
    for character in _ESCAPED_CHARS:
        text = replace(text, lit(character), lit("\\" + character))
    return text


def join_fields(fields: Iterable[Column]) -> Column:
    """Join escaped fields into a CSV record, writing nulls as empty fields."""
    return array_join(array(*fields), ",", null_replacement="")


def _unescape(field: Column) -> Column:
    unescaped = regexp_replace(field, r"(?s)\\(.)", "$1")
    return when(field.contains("\\"), unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a record into unescaped fields. Return null if it ends in a dangling backslash."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(~line.contains("\\"), split(line, ",")).when(
        line.rlike(_COMPLETE_ESCAPES_PATTERN), transform(fields, _unescape)
    )
