"""Missing-value handling and strict casts from strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, floor, unix_seconds, when
from pyspark.sql.types import DataType

from forecourt.schemas import DATE, DOUBLE, INT, LONG, TEXT

# Accepted input formats. Spark's casts alone would also accept " 12", "12d", "NaN" or "2023".
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_PATTERNS_BY_TYPE = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    DOUBLE: r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z",
    DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

_SECONDS_PER_DAY = 86400


def null_if_zero(column_name: str) -> Column:
    """Replace 0 with null. Upstream sources use 0 for missing values."""
    value = col(column_name)
    return when(value != 0, value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp `value` to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if it is malformed, out of range or infinite."""
    if data_type == TEXT:
        return text
    value = when(
        text.rlike(_PATTERNS_BY_TYPE[data_type]),
        text.try_cast(data_type.simpleString()),
    )
    return when(F.abs(value) < float("inf"), value) if data_type == DOUBLE else value


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
