"""Exact statistics that are robust to outliers: medians and sigma-clipped means.

Both operate on value counts (a `value` and its `weight`), which are far smaller than the raw data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from forecourt.operators.baseline import Metric, value_counts
from forecourt.operators.skew import join_lookup, running_total
from forecourt.scratch import SizedTable, materialize, write_and_measure
from forecourt.session import values_per_row

# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_EPSILON = 0.000001


def compute_medians(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Like `baseline`, but return the exact median of the known values in place of each mean."""
    counts = materialize(value_counts(df, keys, metrics), "values")
    ranked = running_total(counts, [*keys, "metric"], "value", "weight")
    half = col("total") / 2
    # The midpoint falls either within one value's weight or on the boundary between two values.
    median_rows = ranked.filter(
        half.between(col("running") - col("weight"), col("running"))
    )
    median_exprs = []
    for metric in metrics:
        value = when(col("metric") == metric.name, col("value"))
        median_exprs.append(
            (F.min(value) / 2 + F.max(value) / 2).alias(metric.mean_column)
        )
    return median_rows.groupBy(*keys).agg(*median_exprs)


def sigma_clipped_means(
    counts: DataFrame, keys: Sequence[str], num_stddevs: float = 3
) -> DataFrame:
    """Remove values beyond `num_stddevs` standard deviations of the group mean until convergence.

    Returns the `kept` and `removed` weight, the number of `rounds` that removed values and the
    final `mean_value`. A group with few distinct values is collected into one row and clipped by
    a UDF. Larger groups stay distributed, at the cost of two aggregations per round.
    """
    counts = materialize(counts, "values")
    large_keys = write_and_measure(
        counts.groupBy(*keys)
        .count()
        .filter(col("count") > values_per_row(counts.sparkSession))
        .drop("count")
    )
    if large_keys.rows == 0:
        return _clip_in_rows(counts, keys, num_stddevs)
    small_groups = join_lookup(counts, large_keys, keys, "anti", null_safe=True)
    large_groups = materialize(
        join_lookup(counts, large_keys, keys, "semi", null_safe=True), "values"
    )
    return _clip_in_rows(small_groups, keys, num_stddevs).unionByName(
        _clip_by_aggregation(large_groups, keys, num_stddevs)
    )


def _clip_in_rows(
    counts: DataFrame, keys: Sequence[str], num_stddevs: float
) -> DataFrame:
    @arrow_udf("kept bigint, rounds int, total double")
    def sigma_clip(groups: pa.Array) -> pa.Array:
        """Run all clipping rounds, vectorized over a batch of groups."""
        group_ids = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
        value, weight = (field.to_numpy() for field in groups.flatten().flatten())
        rounds = np.zeros(len(groups), np.int32)
        while True:
            kept_weight = np.bincount(group_ids, weight)
            total = np.bincount(group_ids, weight * value)
            distance = np.abs(value - (total / kept_weight)[group_ids])
            stddev = np.sqrt(np.bincount(group_ids, weight * distance**2) / kept_weight)
            is_outlier = distance > num_stddevs * stddev[group_ids] + _EPSILON
            if not is_outlier.any():
                columns = [kept_weight.astype(np.int64), rounds, total]
                return pa.StructArray.from_arrays(columns, ["kept", "rounds", "total"])
            rounds[np.unique(group_ids[is_outlier])] += 1
            group_ids = group_ids[~is_outlier]
            value = value[~is_outlier]
            weight = weight[~is_outlier]

    weighted_values = sort_array(collect_list(struct("value", "weight")))
    return (
        counts.groupBy(*keys)
        .agg(
            F.sum("weight").alias("weight"),
            sigma_clip(weighted_values).alias("clipped"),
        )
        .select(*keys, "weight", "clipped.*")
        .select(*keys, *_clipping_columns())
    )


def _clip_by_aggregation(
    counts: DataFrame, keys: Sequence[str], num_stddevs: float
) -> DataFrame:
    """Sigma-clip without collecting the values, tracking each group's bounds in a single row."""
    pending = write_and_measure(
        counts.groupBy(*keys)
        .agg(
            F.sum("weight").alias("all_weight"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns({"mean": col("low"), "reach": lit(float("inf"))})
    )
    has_outliers = _is_outlier("low") | _is_outlier("high")
    converged = []
    for rounds in count():
        stats = write_and_measure(_unclipped_stats(counts, pending, keys, num_stddevs))
        converged.append(
            stats.frame.filter(~has_outliers)
            .withColumns({"weight": col("all_weight"), "rounds": lit(rounds)})
            .select(*keys, *_clipping_columns())
        )
        pending = stats.reduced_to(stats.frame.filter(has_outliers))
        if pending.frame.isEmpty():
            return reduce(DataFrame.unionByName, converged)


def _is_outlier(col_name: str) -> Column:
    return F.abs(col(col_name) - col("mean")) > col("reach")


def _unclipped_stats(
    counts: DataFrame,
    previous_stats: SizedTable,
    keys: Sequence[str],
    num_stddevs: float,
) -> DataFrame:
    """Clip using `previous_stats`, then recompute the range, `mean` and threshold (`reach`).

    The variance is computed in a second pass around the new mean. A single pass would suffer
    catastrophic cancellation when the mean is large relative to the spread.
    """
    value, weight = col("value"), col("weight")

    def join_within_bounds(stats: DataFrame | SizedTable) -> DataFrame:
        joined = join_lookup(counts, stats, keys, "inner", null_safe=True)
        return joined.filter(value.between(col("low"), col("high")))

    group_means = (
        join_within_bounds(previous_stats)
        .filter(~_is_outlier("value"))
        .groupBy(*keys, "all_weight")
        .agg(
            F.sum(weight).alias("kept"),
            F.sum(value * weight).alias("total"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumn("mean", col("total") / col("kept"))
    )
    variance = F.sum(F.pow(value - col("mean"), 2) * weight) / col("kept")
    threshold = (num_stddevs * sqrt(variance) + _EPSILON).alias("reach")
    return join_within_bounds(group_means).groupBy(*group_means.columns).agg(threshold)


def _clipping_columns() -> list[Column]:
    kept_weight = col("kept")
    return [
        kept_weight,
        (col("weight") - kept_weight).alias("removed"),
        col("rounds"),
        (col("total") / kept_weight).alias("mean_value"),
    ]
