"""Storage layouts for ads that enable partition pruning and shuffle-free joins."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from forecourt.cars import DEAL_SCORECARD, METRICS, MODEL, get_latest_ads
from forecourt.operators.baseline import baseline
from forecourt.operators.scoring import score
from forecourt.operators.skew import repartition_evenly
from forecourt.schemas import GRADING_COLUMNS, LONG_TEXT_COLUMNS
from forecourt.scratch import scratch_path
from forecourt.session import shuffle_partitions
from forecourt.sources.tables import (
    read_table,
    write_bucketed,
    write_partitioned,
    write_measured,
)


def ads_by_date_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date | None] | None = None,
) -> DataFrame:
    """Write raw ads partitioned by date, without long text columns, and report partition skew.

    Pass `dates` to overwrite only those partitions; include None for the null-date partition.
    """
    records = read_table(spark, data_dir, "raw_ads").drop(*LONG_TEXT_COLUMNS)
    if dates is not None:
        null_date_filter = isnull("date") & lit(None in dates)
        records = records.filter(
            col("date").isin([day for day in dates if day]) | null_date_filter
        )
    path = output_dir or scratch_path(spark, "ads-by-date")
    repartitioned = repartition_evenly(records, ["date"])
    stored_ads = write_partitioned(
        repartitioned, path, "date", keep_others=dates is not None
    )
    partition_stats = stored_ads.groupBy("date").agg(
        count("*").alias("row_count"), count_distinct("unique_id").alias("distinct_ids")
    )
    return partition_stats.withColumn(
        "row_share", col("row_count") / stored_ads.agg(count("*")).scalar()
    )


def colocated_ad_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_prefix: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the latest ads, baseline and scores, then compute grades from the stored tables.

    Ads and scores are bucketed and sorted by id, and registered in the catalog as
    `<table_prefix>_ads` and `<table_prefix>_scores`, so joining them by id needs no shuffle.
    """
    path = output_dir or scratch_path(spark, "colocated")
    prefix = (
        table_prefix or f"forecourt_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    )
    buckets = buckets or shuffle_partitions(spark)

    latest_ads = get_latest_ads(read_table(spark, data_dir, "raw_ads"))
    ads = write_bucketed(
        latest_ads, f"{prefix}_ads", f"{path}/ads", ["unique_id", "date"], buckets
    )
    means = write_measured(baseline(ads, MODEL, METRICS), f"{path}/baseline")
    scored = score(ads.select(*GRADING_COLUMNS), DEAL_SCORECARD, means)
    scored = scored.select(
        "unique_id", *DEAL_SCORECARD.mean_columns, *DEAL_SCORECARD.score_columns
    )
    scores = write_bucketed(
        scored, f"{prefix}_scores", f"{path}/scores", ["unique_id"], buckets
    )

    deal = DEAL_SCORECARD.grade_of(map(col, DEAL_SCORECARD.score_columns)).alias("deal")
    return ads.join(scores.hint("merge"), "unique_id").select(
        "unique_id", "date", *MODEL, "price", *DEAL_SCORECARD.score_columns, deal
    )
