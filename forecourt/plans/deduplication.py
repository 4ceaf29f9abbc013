"""Jobs that deduplicate raw records to one row per ad or per car."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from forecourt.cars import (
    CAR_IDENTITY_COLUMNS,
    RECORD_VERSION,
    get_latest_ads,
    has_car_identity,
)
from forecourt.operators.components import build_edges, with_clusters
from forecourt.operators.dedup import (
    audit_duplicates,
    deduplicate_with_counts,
    keep_any,
    require_deduplicated,
)
from forecourt.schemas import LONG_TEXT_COLUMNS
from forecourt.scratch import materialize, scratch_path
from forecourt.sources.tables import read_table, write_table


def deduplicate_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each ad and verify that every id appears exactly once."""
    raw_df = read_table(spark, data_dir, "raw_ads")

    def verify(written_df: DataFrame) -> None:
        require_deduplicated(
            audit_duplicates({"raw": raw_df, "dedup": written_df}, "unique_id"), "dedup"
        )

    return write_table(
        get_latest_ads(raw_df),
        output_dir or scratch_path(spark, "dedup"),
        verify=verify,
    )


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and total ad ids before and after deduplication."""
    raw_df = read_table(spark, data_dir, "raw_ads")
    return audit_duplicates(
        {"raw": raw_df, "dedup": get_latest_ads(raw_df)}, "unique_id"
    )


def dedup_any_version(
    spark: SparkSession, data_dir: str, key: str = "unique_id"
) -> DataFrame:
    """Keep an arbitrary record per `key`, dropping long text columns. Use if recency is irrelevant."""
    return keep_any(read_table(spark, data_dir, "raw_ads"), key).drop(
        *LONG_TEXT_COLUMNS
    )


def distinct_ad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records on all ad columns and count the copies of each."""
    return deduplicate_with_counts(read_table(spark, data_dir, "raw_ads"), "record_id")


def dedup_reposted_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ad for each car, with the car's ad count and earliest ad date.

    Ads refer to the same car if make, model, year, mileage and city are all known and equal.
    """
    raw_df = read_table(spark, data_dir, "raw_ads")
    fallback_key = when(~has_car_identity(), col("unique_id"))
    return (
        get_latest_ads(raw_df, raw_df.columns)
        .groupBy(*CAR_IDENTITY_COLUMNS, fallback_key)
        .agg(
            F.max(struct(*RECORD_VERSION, "unique_id", "price")).alias("newest"),
            count("*").alias("ads"),
            F.min("date").alias("first_date"),
        )
        .select("newest.unique_id", "newest.date", "newest.price", "ads", "first_date")
    )


def same_car_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ads for the same car as connected components linked by car identity or URL.

    The cluster id is the lowest ad id in the cluster.
    """
    raw_df = read_table(spark, data_dir, "raw_ads")
    ads_df = materialize(
        get_latest_ads(raw_df, ["unique_id", "url_anonymized", *CAR_IDENTITY_COLUMNS])
    )
    url_edges_df = build_edges(ads_df, "unique_id", ["url_anonymized"])
    identity_edges_df = build_edges(
        ads_df.filter(has_car_identity()), "unique_id", CAR_IDENTITY_COLUMNS
    )
    clustered_df = with_clusters(
        ads_df.select("unique_id"), "unique_id", url_edges_df.union(identity_edges_df)
    )
    return clustered_df.withColumnRenamed("cluster_size", "cluster_ads")
