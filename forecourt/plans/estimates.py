"""Low-cost approximate statistics for tables too large for an exact daily audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index

from forecourt.cars import METRICS, MODEL, get_latest_ads
from forecourt.operators.sketches import (
    key_sketch_aggregates,
    find_frequent_keys,
    build_key_sketches,
    approx_quantiles,
)
from forecourt.scratch import scratch_path
from forecourt.sources.tables import read_table, write_table


def approx_duplicate_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches of ad ids and estimate distinct ad counts from the sketches alone.

    `period` is yyyy-MM, 'undated', or 'all' for the union of all sketches.
    """
    month = coalesce(
        substring_index(col("date").cast("string"), "-", 2), lit("undated")
    )
    sketches_df = write_table(
        build_key_sketches(read_table(spark, data_dir, "raw_ads"), "unique_id", month),
        output_dir or scratch_path(spark, "id-summaries"),
    )
    overall_df = sketches_df.agg(lit("all").alias("period"), *key_sketch_aggregates())
    return (
        sketches_df.groupBy("period")
        .agg(*key_sketch_aggregates())
        .unionByName(overall_df)
    )


def approx_model_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 of mileage, price and year per make and model."""
    ads_df = get_latest_ads(read_table(spark, data_dir, "raw_ads")).dropna(subset=MODEL)
    return approx_quantiles(
        ads_df, MODEL, METRICS, {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )


def frequent_ad_ids(
    spark: SparkSession, data_dir: str, share: float = 1 / 500
) -> DataFrame:
    """Find ids on at least `share` of all records; deduplicating these would merge unrelated cars."""
    return find_frequent_keys(
        read_table(spark, data_dir, "raw_ads"), "unique_id", share
    )
