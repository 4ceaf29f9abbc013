"""Per-group means that exclude missing values.

Means are derived from totals: a row count, plus the count and sum of each metric's non-missing
values. Totals can be added and subtracted, so the same representation supports full recomputes,
rollups, rolling windows and incremental updates.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    rint,
    struct,
    try_divide,
    unix_date,
)

from forecourt.functions.values import null_if_zero
from forecourt.schemas import DOUBLE, LONG, Field

_QUANTIZATION_SCALES = (2.0**24, 2.0**-10)


@dataclass(frozen=True)
class Metric:
    """A numeric column in which both null and 0 are treated as missing.

    Floating-point sums depend on row order, so a mean on a threshold could change grades between
    runs. To avoid this, `fractional` values are split losslessly into parts quantized to fixed
    power-of-two scales, which sum without rounding at any realistic size. The coarsest part also
    prevents catastrophic cancellation when an extreme outlier is added and later retracted.
    """

    name: str
    fractional: bool = False

    @property
    def mean_column(self) -> str:
        return f"avg_{self.name}"

    @property
    def count_column(self) -> str:
        return f"{self.name}_known"

    @property
    def sum_columns(self) -> list[str]:
        num_parts = len(_QUANTIZATION_SCALES) + 1 if self.fractional else 1
        return [f"{self.name}_sum_{part}" for part in range(num_parts)]

    def count(self) -> Column:
        """Return the row's contribution to `count_column`."""
        return null_if_zero(self.name).isNotNull().cast("int")

    def parts(self) -> list[Column]:
        """Return the row's contribution to each of `sum_columns`."""
        remainder = coalesce(col(self.name).cast("double"), lit(0.0))
        parts = []
        for scale in _QUANTIZATION_SCALES if self.fractional else ():
            parts.append(rint(remainder / scale) * scale)
            remainder = remainder - parts[-1]
        return [*parts, remainder]

    def total(self) -> Column:
        return reduce(operator.add, map(col, self.sum_columns))

    def mean(self) -> Column:
        """Return the mean of non-missing values from a totals row, or null if there are none."""
        return try_divide(self.total(), col(self.count_column))

    def mean_of_others(self) -> Column:
        """Return the leave-one-out mean for a row that includes its group's totals."""
        sums = (col(name) - part for name, part in zip(self.sum_columns, self.parts()))
        return try_divide(
            reduce(operator.add, sums), col(self.count_column) - self.count()
        )


def total_fields(metrics: Sequence[Metric]) -> list[Field]:
    """Return the schema fields for the additive columns of a totals table."""
    fields = [Field("ads", LONG)]
    for metric in metrics:
        fields.append(Field(metric.count_column, LONG))
        fields.extend(Field(name, DOUBLE) for name in metric.sum_columns)
    return fields


def total_columns(metrics: Sequence[Metric]) -> list[str]:
    return [field.name for field in total_fields(metrics)]


def total_aggregates(
    metrics: Sequence[Metric], sign: Column | None = None
) -> list[Column]:
    """Build the aggregate expressions for totals. Rows whose `sign` is -1 are subtracted."""
    terms = [lit(1)]
    for metric in metrics:
        terms += [metric.count(), *metric.parts()]
    if sign is not None:
        terms = [term * sign for term in terms]
    return [
        F.sum(term).alias(name) for term, name in zip(terms, total_columns(metrics))
    ]


def merge_total_aggregates(metrics: Sequence[Metric]) -> list[Column]:
    """Build the aggregate expressions that merge partial totals."""
    return [F.sum(name).alias(name) for name in total_columns(metrics)]


def mean_expressions(metrics: Sequence[Metric]) -> list[Column]:
    return [metric.mean().alias(metric.mean_column) for metric in metrics]


def group_totals(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric],
    sign: Column | None = None,
) -> DataFrame:
    return df.groupBy(*keys).agg(*total_aggregates(metrics, sign))


def merge_totals(
    parts: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Sum partial totals by `keys`. They may be deltas, so groups with zero `ads` are retained."""
    return parts.groupBy(*keys).agg(*merge_total_aggregates(metrics))


def baseline(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute each metric's mean per group in one aggregation. Null is a valid grouping key.

    `extra_columns` lists the totals columns to return alongside the means.
    """
    return group_totals(df, keys, metrics).select(
        *keys, *mean_expressions(metrics), *extra_columns
    )


def trailing_baseline(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric],
    date_column: str,
    days: int,
) -> DataFrame:
    """Compute rolling means per group and date over the last `days` days, including that date.

    The window runs over daily totals, so its size is bounded by the date range, not the group size.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_column))
        .rangeBetween(1 - days, 0)
    )
    rolling_sums = [
        F.sum(name).over(window).alias(name) for name in total_columns(metrics)
    ]
    daily = group_totals(
        df.dropna(subset=[*keys, date_column]), [*keys, date_column], metrics
    )
    return daily.select(*keys, date_column, *rolling_sums).select(
        *keys, date_column, *mean_expressions(metrics)
    )


def value_counts(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Count the rows (`weight`) with each non-missing `value`, per group and `metric`."""
    pairs = [
        struct(
            lit(metric.name).alias("metric"),
            col(metric.name).cast("double").alias("value"),
        )
        for metric in metrics
    ]
    return (
        df.select(*keys, inline(array(*pairs)))
        .filter(col("value") != 0)
        .groupBy(*keys, "metric", "value")
        .agg(F.count("*").alias("weight"))
    )
