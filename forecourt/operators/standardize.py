"""Cast string columns to their schema types and flag invalid rows with a rejection reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    when,
)

from forecourt.functions.values import try_cast_strict
from forecourt.schemas import TEXT, Field

VALIDATION_FIELDS = (Field("reason"), Field("bad_fields"))


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that filters do not recompute it.

    Spark inlines a regular expression into every filter it pushes down, but it cannot push a
    filter past the generator that produces the column.
    """
    return df.withColumn(col_name, explode(array(expr)))


def standardize(
    df: DataFrame, fields: Sequence[Field], id_col: str, is_malformed: Column
) -> DataFrame:
    """Cast the string columns in `fields` to their declared types and add validation columns.

    `reason` is null for a valid row. Otherwise it is the first that applies of 'malformed',
    'missing_id' (`id_col` is null) and 'bad_value' (a cast failed). For 'bad_value', `bad_fields`
    lists every column that failed. Invalid rows are never dropped and raise no errors.
    """
    columns, cast_failures = {}, []
    for field in fields:
        if field.type != TEXT:
            presence_col = f"_{field.name}_sent"
            columns[field.name] = try_cast_strict(col(field.name), field.type)
            columns[presence_col] = isnotnull(field.name)
            cast_failures.append(
                when(col(presence_col) & isnull(field.name), field.name)
            )
    bad_fields = col("bad_fields")
    reason = (
        when(is_malformed, "malformed")
        .when(isnull(id_col), "missing_id")
        .when(bad_fields != "", "bad_value")
    )
    typed = df.withColumns(columns).withColumn(
        "bad_fields", concat_ws(",", *cast_failures)
    )
    return with_pushdown_barrier(typed, "reason", reason).select(
        *df.columns,
        "reason",
        when(col("reason") == "bad_value", bad_fields).alias("bad_fields"),
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(isnull("reason"))


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter(isnotnull("reason"))


def drop_raw_input(parsed: DataFrame) -> DataFrame:
    """Drop the raw `record` column and keep `line` only for rejected rows."""
    return parsed.drop("record").withColumn(
        "line", when(isnotnull("reason"), col("line"))
    )
