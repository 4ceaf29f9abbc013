"""Jobs on ad version history, including the records that deduplication discards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, struct

from forecourt.cars import DEAL_SCORECARD, GRADED_VALUES, MILEAGE, MODEL, RECORD_VERSION
from forecourt.functions.values import null_if_zero
from forecourt.operators.versions import (
    find_conflicting_rows,
    find_decreases,
    fill_from_history,
    number_versions,
    build_validity_periods,
)
from forecourt.plans.grading import scored_ads
from forecourt.sources.tables import read_table


def ad_version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ad's records a row number and a dense rank by date, latest first."""
    records = read_table(spark, data_dir, "raw_ads").select(
        "unique_id", *RECORD_VERSION
    )
    return number_versions(records, "unique_id", *RECORD_VERSION).select(
        "unique_id",
        col("row_number").alias("ad_number"),
        col("day_number").alias("date_number"),
        "record_id",
        "date",
    )


def latest_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads with conflicting records on their latest date, where the tie-breaker sets the grade."""
    raw_ads = read_table(spark, data_dir, "raw_ads")
    records = raw_ads.select("unique_id", *RECORD_VERSION, *GRADED_VALUES)
    return (
        find_conflicting_rows(records, "unique_id", "date", GRADED_VALUES)
        .groupBy("unique_id", "date")
        .agg(
            count_distinct(struct(*GRADED_VALUES)).alias("variants"),
            count_distinct("record_id").alias("records"),
            F.min(null_if_zero("price")).alias("min_price"),
            F.max(null_if_zero("price")).alias("max_price"),
        )
    )


def dedup_fill_unknowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each ad, filling missing values from older versions."""
    value_exprs = {
        name: col(name) if name in MODEL else null_if_zero(name)
        for name in GRADED_VALUES
    }
    raw_ads = read_table(spark, data_dir, "raw_ads")
    return fill_from_history(raw_ads, "unique_id", RECORD_VERSION, value_exprs)


def ad_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods for each ad's known prices, with the change from the previous price."""
    raw_ads = read_table(spark, data_dir, "raw_ads")
    priced_ads = raw_ads.filter(isnotnull("date") & (col("price") != 0))
    periods = build_validity_periods(
        priced_ads, "unique_id", *RECORD_VERSION, value="price"
    )
    return periods.withColumnRenamed("change", "price_change")


def mileage_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads whose reported mileage decreases over time, across ad records and mileage readings.

    `undeserved_point` flags a low-mileage point that the ad would not earn at its peak mileage.
    """
    raw_ads, readings = (
        read_table(spark, data_dir, name).select("unique_id", "date", "mileage")
        for name in ("raw_ads", "mileage_readings")
    )
    rollbacks = find_decreases(
        raw_ads.union(readings).filter(col("mileage") != 0),
        "unique_id",
        "date",
        "mileage",
    )
    rule = DEAL_SCORECARD.rule_for(MILEAGE)
    qualifies_at_peak = rule.mean_or_stand_in() - col("peak") > rule.gap
    return (
        scored_ads(spark, data_dir)
        .join(rollbacks, "unique_id")
        .select(
            "unique_id",
            "mileage",
            "deal",
            "falls",
            "largest_fall",
            "last_fall",
            col("peak").alias("peak_mileage"),
            ((col(rule.score_column) == 1) & ~qualifies_at_peak).alias(
                "undeserved_point"
            ),
        )
    )
