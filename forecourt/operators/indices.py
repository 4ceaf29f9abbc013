"""Like-for-like indices, which keep changes in the item mix from being mistaken for a trend.

Both indices are geometric means of ratios, so values must be positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    exp,
    lag,
    log,
    max_by,
    product,
    struct,
    trunc,
    when,
)

from forecourt.operators.skew import join_lookup
from forecourt.scratch import materialize


def monthly_ratios(
    df: DataFrame, item_keys: Sequence[str], version: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the month-over-month `ratio` of each item's last value, for consecutive months only.

    The first `version` column is the date. Each window partition holds one item's monthly rows.
    """
    month = trunc(version[0], "month")
    last_value = max_by(value_column, struct(*version))
    monthly = df.groupBy(*item_keys, month.alias("month")).agg(
        last_value.alias(value_column)
    )
    window = Window.partitionBy(*item_keys).orderBy("month")
    is_consecutive = add_months(lag("month").over(window), 1) == col("month")
    ratio = when(is_consecutive, col(value_column) / lag(value_column).over(window))
    return monthly.select(*item_keys, "month", ratio.alias("ratio")).dropna(
        subset="ratio"
    )


def chained_index(ratios: DataFrame, group_column: str) -> DataFrame:
    """Compute `items`, `cuts`, `rises`, the geometric mean `ratio` and `index` per group and month.

    The index is the cumulative product of the mean ratios; months with no ratios do not change it.
    """
    ratio = col("ratio")
    monthly = ratios.groupBy(group_column, "month").agg(
        count("*").alias("items"),
        count_if(ratio < 1).alias("cuts"),
        count_if(ratio > 1).alias("rises"),
        exp(avg(log(ratio))).alias("ratio"),
    )
    cumulative_window = Window.partitionBy(group_column).orderBy("month")
    return monthly.withColumn("index", product(ratio).over(cumulative_window))


def relative_levels(
    df: DataFrame,
    category_keys: Sequence[str],
    location_keys: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Compute each location's `level` relative to the same categories in all other locations.

    Only categories that also occur elsewhere are included; `kinds` counts them and `items` counts
    their rows. Rows are pre-aggregated by category and location before the join.
    """
    item_count = col("items")
    log_sum = col("logs")
    aggregates = count("*").alias("items"), F.sum(log(value_column)).alias("logs")
    subtotals = materialize(
        df.groupBy(*category_keys, *location_keys).agg(*aggregates), "cells"
    )
    totals = subtotals.groupBy(*category_keys).agg(
        F.sum(item_count).alias("all"), F.sum(log_sum).alias("all_logs")
    )
    comparable = join_lookup(subtotals, totals, category_keys, "inner").filter(
        col("all") > item_count
    )
    other_log_mean = (col("all_logs") - log_sum) / (col("all") - item_count)
    return comparable.groupBy(*location_keys).agg(
        F.sum(item_count).alias("items"),
        count("*").alias("kinds"),
        exp(F.sum(log_sum - item_count * other_log_mean) / F.sum(item_count)).alias(
            "level"
        ),
    )
