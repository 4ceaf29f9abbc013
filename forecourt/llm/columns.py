"""Helpers for isolating the caller's columns from an operator's intermediate columns."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
    xxhash64,
)

ROW_COLUMN = "row"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Read a column as text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns of a row. Spark cannot hash maps or variants, so they are cast to string."""
    values = [
        (
            column(name).cast("string")
            if re.search(r"\b(map<|variant\b)", dtype)
            else column(name)
        )
        for name, dtype in rows.dtypes
    ]
    return xxhash64(*values)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even with repeated or nested references."""
    return transform(array(value), lambda x: body(x))[0]


def pack_rows(rows: DataFrame, **intermediates: Column) -> DataFrame:
    """Nest the input columns in the `ROW_COLUMN` struct so `intermediates` cannot collide with them."""
    return rows.select(
        struct("*").alias(ROW_COLUMN),
        *(v.alias(name) for name, v in intermediates.items()),
    )


def unpack_rows(packed_df: DataFrame, *kept: str, **results: Column) -> DataFrame:
    """Restore the input columns, followed by the `kept` intermediate columns and `results`.

    A result replaces any input column of the same name, keeping its position.
    """
    results = {name: col(name) for name in kept} | results
    result_names = {name.lower(): name for name in results}
    input_columns = {
        result_names.get(name.lower(), name): col(ROW_COLUMN)[name]
        for name in packed_df.schema[ROW_COLUMN].dataType.names
    }
    return packed_df.select(
        *(value.alias(name) for name, value in (input_columns | results).items())
    )
