"""Operators for ranking, backfilling and analyzing the version history of records."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dense_rank,
    desc_nulls_last,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from forecourt.operators.skew import (
    SLICE_COLUMN,
    repartition_by_slice,
    join_lookup,
    split_hot_groups,
)

_NULL_DAY_SENTINEL = -(2**40)


def number_versions(
    df: DataFrame, key: str, date_col: str, tie_break: str
) -> DataFrame:
    """Rank each key's rows newest first, adding `row_number` and `day_number` (dense date rank).

    To handle skew, hot keys are ranked within slices. Only their row counts per date and slice
    go through a per-key window, which computes each slice's starting offset.
    """
    date_desc = desc_nulls_last(date_col)
    tie_break_desc = desc_nulls_last(tie_break)
    key_window = Window.partitionBy(key)
    day_number = dense_rank().over(key_window.orderBy(date_desc)).cast("long")

    regular_df, hot_df = split_hot_groups(df, [key], [date_desc, tie_break_desc])
    ranked_df = regular_df.withColumn(
        "row_number",
        row_number().over(key_window.orderBy(date_desc, tie_break_desc)).cast("long"),
    ).withColumn("day_number", day_number)
    if hot_df is None:
        return ranked_df

    slice_keys = [key, date_col, SLICE_COLUMN]
    row_offset = F.sum("count").over(key_window.orderBy(date_desc, SLICE_COLUMN)) - col(
        "count"
    )
    offsets_df = (
        hot_df.groupBy(*slice_keys)
        .count()
        .select(
            *slice_keys, row_offset.alias("_before"), day_number.alias("day_number")
        )
    )
    slice_row_number = row_number().over(
        Window.partitionBy(*slice_keys).orderBy(tie_break_desc)
    )
    joined_df = repartition_by_slice(
        join_lookup(hot_df, offsets_df, slice_keys, "inner", null_safe=True)
    )
    return ranked_df.unionByName(
        joined_df.withColumn("row_number", col("_before") + slice_row_number).drop(
            "_before", SLICE_COLUMN
        )
    )


def fill_from_history(
    df: DataFrame, key: str, version: Sequence[str], value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key with the latest non-null value of each of `value_exprs`.

    The first `version` column comes from the latest version. `filled` counts the values that
    were null in that version and were filled from an older one.
    """
    row_version = struct(*version)
    latest_version = F.max(row_version)
    latest_values, filled_flags = [], []
    for name, value in value_exprs.items():
        version_if_present = when(value.isNotNull(), row_version)
        latest_values.append(max_by(value, version_if_present).alias(name))
        filled_flags.append(
            when(F.max(version_if_present) < latest_version, 1).otherwise(0)
        )
    return df.groupBy(key).agg(
        latest_version[version[0]].alias(version[0]),
        *latest_values,
        reduce(operator.add, filled_flags).alias("filled"),
    )


def find_conflicting_rows(
    df: DataFrame, key: str, date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the rows on each key's latest date, for keys where those rows differ in `columns`.

    A single aggregation finds the minimum and maximum variant on the latest date. Rows are
    fetched only where the two differ, which keeps downstream exact distinct counts cheap.
    """
    variant = struct(*columns).alias("variant")
    recency = coalesce(unix_date(date_col), lit(_NULL_DAY_SENTINEL))
    conflicting_keys_df = (
        df.groupBy(key)
        .agg(
            F.max(date_col).alias(date_col),
            F.min(struct(-recency, variant))["variant"].alias("least"),
            F.max(struct(recency, variant))["variant"].alias("greatest"),
        )
        .filter(col("least") != col("greatest"))
        .select(key, date_col)
    )
    return join_lookup(df, conflicting_keys_df, [key, date_col], "semi", null_safe=True)


def build_validity_periods(
    df: DataFrame, key: str, date_col: str, tie_break: str, value: str
) -> DataFrame:
    """Build SCD Type 2 periods, [`valid_from`, `valid_to`), in which a key's value is unchanged.

    Only the last value of each day is used, so each window has at most one row per calendar day.
    `change` is the difference from the previous period's value.
    """
    date_window = Window.partitionBy(key).orderBy(date_col)
    return (
        df.groupBy(key, date_col)
        .agg(max_by(value, tie_break).alias(value))
        .withColumn("_previous", lag(value).over(date_window))
        .filter(~col(value).eqNullSafe(col("_previous")))
        .select(
            key,
            col(date_col).alias("valid_from"),
            lead(date_col).over(date_window).alias("valid_to"),
            value,
            (col(value) - col("_previous")).alias("change"),
        )
    )


def find_decreases(df: DataFrame, key: str, date_col: str, value: str) -> DataFrame:
    """Find keys whose integer `value` decreases from one observed date to the next.

    Uses the daily maximum, which limits each window to one row per calendar day. Rows with a null
    key, date or value are ignored. Returns each key's decrease count (`falls`), largest decrease
    (`largest_fall`), latest decrease date (`last_fall`) and maximum value (`peak`).
    """
    non_null_df = df.dropna(subset=[key, date_col, value])
    daily_max_df = non_null_df.groupBy(key, date_col).agg(F.max(value).alias(value))
    decrease = lag(value).over(Window.partitionBy(key).orderBy(date_col)).cast(
        "long"
    ) - col(value)
    is_decrease = col("_drop") > 0
    return (
        daily_max_df.withColumn("_drop", decrease)
        .groupBy(key)
        .agg(
            count_if(is_decrease).alias("falls"),
            F.max("_drop").alias("largest_fall"),
            F.max(when(is_decrease, col(date_col))).alias("last_fall"),
            F.max(value).alias("peak"),
        )
        .filter(col("falls") > 0)
    )
