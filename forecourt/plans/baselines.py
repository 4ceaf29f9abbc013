"""Baseline jobs: compute the means per make and model that ads are compared against."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, try_divide

from forecourt.cars import METRICS, MILEAGE, MODEL, PRICE, YEAR, get_latest_ads
from forecourt.functions.text import fold
from forecourt.operators.baseline import (
    Metric,
    merge_total_aggregates,
    baseline,
    group_totals,
    mean_expressions,
    total_aggregates,
    value_counts,
)
from forecourt.operators.robust import sigma_clipped_means
from forecourt.sources.tables import read_table


def model_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean mileage, price and year of the latest ads per make and model."""
    return baseline(
        get_latest_ads(read_table(spark, data_dir, "raw_ads")), MODEL, METRICS
    )


def single_metric_baselines(
    spark: SparkSession, data_dir: str, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Compute one baseline per metric, omitting groups with no known value for that metric."""
    metric_structs = [
        struct(
            lit(metric.name).alias("metric"),
            *MODEL,
            col(metric.count_column).alias("known_values"),
            metric.mean().alias("mean_value"),
        )
        for metric in metrics
    ]
    ads_df = get_latest_ads(read_table(spark, data_dir, "raw_ads"))
    return (
        group_totals(ads_df, MODEL, metrics)
        .select(inline(array(*metric_structs)))
        .filter(col("known_values") > 0)
    )


def baseline_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means with zeros included, and the resulting bias."""
    means_with_zeros, biases = [], []
    for metric in METRICS:
        mean = try_divide(metric.total(), col(f"{metric.name}_present"))
        means_with_zeros.append(mean.alias(metric.mean_column))
        biases.append((mean - metric.mean()).alias(f"{metric.name}_bias"))
    non_null_counts = [
        count(metric.name).alias(f"{metric.name}_present") for metric in METRICS
    ]
    return (
        get_latest_ads(read_table(spark, data_dir, "raw_ads"))
        .groupBy(*MODEL)
        .agg(*total_aggregates(METRICS), *non_null_counts)
        .select(*MODEL, *means_with_zeros, *biases)
    )


def complete_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline rows where make, model and all three means are non-null."""
    ads_df = get_latest_ads(read_table(spark, data_dir, "raw_ads"))
    return baseline(ads_df, MODEL, [YEAR, MILEAGE, PRICE]).dropna()


def folded_name_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline with make and model normalized for case, accents and whitespace."""
    ads_df = get_latest_ads(read_table(spark, data_dir, "raw_ads"))
    normalized_keys = {f"{name}_key": fold(col(name)) for name in MODEL}
    return (
        group_totals(ads_df, MODEL, METRICS)
        .withColumns(normalized_keys)
        .filter((col("make_key") != "") & (col("model_key") != ""))
        .groupBy(*normalized_keys)
        .agg(count("*").alias("spellings"), *merge_total_aggregates(METRICS))
        .select(*normalized_keys, "ads", "spellings", *mean_expressions(METRICS))
    )


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means after iteratively removing outliers beyond three standard deviations."""
    ads_df = get_latest_ads(read_table(spark, data_dir, "raw_ads")).dropna(subset=MODEL)
    return sigma_clipped_means(value_counts(ads_df, MODEL, METRICS), [*MODEL, "metric"])
