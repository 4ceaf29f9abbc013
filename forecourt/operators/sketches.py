"""Approximate aggregates from fixed-size sketches, for audits that should not shuffle every key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.values import null_if_zero
from forecourt.operators.baseline import Metric

# 2**15 registers give a standard error of 0.6% in at most 32 KB.
_REGISTER_BITS = 15
_QUANTILE_ACCURACY = 1000
_MERGING_TASKS = 64


def _merge_bucket() -> Column:
    """Bucket partitions for a two-stage merge, so that no single task receives every sketch."""
    return spark_partition_id() % _MERGING_TASKS


def build_key_sketches(df: DataFrame, key: str, period: Column) -> DataFrame:
    """Return the exact non-null key count and a HyperLogLog sketch of distinct keys per period."""
    sketch = hll_sketch_agg(when(isnotnull(key), xxhash64(key)), _REGISTER_BITS)
    return (
        df.withColumn("_lane", _merge_bucket())
        .groupBy(period.alias("period"), "_lane")
        .agg(count(key).alias("sum_ids"), sketch.alias("sketch"))
        .groupBy("period")
        .agg(F.sum("sum_ids").alias("sum_ids"), hll_union_agg("sketch").alias("sketch"))
    )


def key_sketch_aggregates() -> list[Column]:
    """Return aggregates that merge `build_key_sketches` rows into a total and distinct estimate."""
    return [
        coalesce(F.sum("sum_ids"), lit(0)).alias("sum_ids"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_ids"),
    ]


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate quantiles of the known values per group and `metric`, within 0.1% rank error."""
    summaries = []
    for metric in metrics:
        value = null_if_zero(metric.name).cast("double")
        estimates = percentile_approx(
            value, list(quantiles.values()), _QUANTILE_ACCURACY
        )
        summaries.append(
            struct(
                lit(metric.name).alias("metric"),
                count(value).alias("known_values"),
                *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            )
        )
    return (
        df.groupBy(*keys)
        .agg(array(*summaries).alias("summaries"))
        .select(*keys, inline("summaries"))
        .filter(col("known_values") > 0)
    )


def find_frequent_keys(df: DataFrame, key: str, support: float) -> DataFrame:
    """Return all keys with a relative frequency of at least `support`, and none below half of it.

    A frequent-items sketch that tracks k keys has an error of at most 3.5 / k of the row count,
    in any row order. Here that is under an eighth of `support`, and the cutoff lies midway
    between the two bounds.
    """
    max_tracked = lit(math.ceil(28 / support))
    merged = (
        df.withColumn("_lane", _merge_bucket())
        .groupBy("_lane")
        .agg(
            call_function("approx_top_k_accumulate", col(key), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Combining zero sketches fails. Group by a constant so that empty tasks emit no result.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("rows").alias("rows"),
        )
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / support))
    )
    return (
        merged.select("rows", inline(top_k))
        .filter(col("count") >= 0.75 * support * col("rows"))
        .select(col("item").alias(key), col("count").alias("estimated_rows"))
    )
