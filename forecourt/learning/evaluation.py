"""Holdout splitting and model evaluation reports."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from forecourt.cars import MODEL
from forecourt.operators.skew import join_lookup
from forecourt.sources.tables import write_table

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
MIN_TRAINING_ADS = 30


def is_held_out() -> Column:
    return col("record_id") % HOLDOUT_MODULUS == 0


def select_evaluation_ads(
    estimates: DataFrame, ads: DataFrame, target: Column
) -> DataFrame:
    """Select held-out `estimates` with a non-null `target` for car models with enough training ads.

    Adds `group_mean`, the car model's mean training target, as a baseline prediction.
    """
    group_stats = (
        ads.filter(~col("held_out") & target.isNotNull())
        .groupBy(*MODEL)
        .agg(avg(target).alias("group_mean"), count("*").alias("training_ads"))
        .filter(col("training_ads") >= MIN_TRAINING_ADS)
    )
    held_out = estimates.filter(col("held_out") & target.isNotNull())
    return join_lookup(held_out, group_stats, MODEL, "inner")


def write_report(test_ads: DataFrame, path: str, **metrics: Column) -> None:
    """Write and log a single-row report with the `test_ads` count and the given metrics."""
    columns = [metric.alias(name) for name, metric in metrics.items()]
    report = write_table(test_ads.agg(count("*").alias("test_ads"), *columns), path)
    log.info("%s: %s", path, report.first().asDict())
