"""Jobs that grade the latest version of each ad against the means for its make and model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.cars import DEAL_SCORECARD, GRADED_VALUES, METRICS, MODEL, get_latest_ads
from forecourt.operators.baseline import baseline
from forecourt.operators.scoring import Scorecard, MissingValuePolicy, grade, score
from forecourt.operators.skew import join_long_tail
from forecourt.schemas import GRADING_COLUMNS, SHORT_COLUMNS
from forecourt.scratch import write_and_measure, scratch_path, scratch_scope
from forecourt.sources.tables import read_table, write_table


def _current_means(raw_ads: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    return baseline(get_latest_ads(raw_ads, GRADED_VALUES), MODEL, METRICS, kept)


def graded_ads(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SHORT_COLUMNS
) -> DataFrame:
    """Return the latest ads with their `deal` grade. Only `columns` are read and shuffled.

    For wide rows, the baseline comes from a separate deduplication of just the graded columns, so
    the rows go straight to the sink after one shuffle. Narrow rows are cheaper to materialize and
    read twice. The baseline also counts ads per model, so detecting hot keys needs no extra scan.
    """
    raw_ads = read_table(spark, data_dir, "raw_ads")
    ads = get_latest_ads(raw_ads, columns)
    if not set(SHORT_COLUMNS) <= set(columns):
        return grade(ads, DEAL_SCORECARD)
    means = write_and_measure(_current_means(raw_ads, kept=["ads"]))
    ads_with_means = join_long_tail(ads, means, MODEL, like=means.frame, weight="ads")
    return ads_with_means.select(*columns, DEAL_SCORECARD.grade().alias("deal"))


def scored_ads(
    spark: SparkSession, data_dir: str, scorecard: Scorecard = DEAL_SCORECARD
) -> DataFrame:
    """Return the grading columns of the latest ads with their means, scores and `deal` grade."""
    return score(
        get_latest_ads(read_table(spark, data_dir, "raw_ads"), GRADING_COLUMNS),
        scorecard,
    )


def deal_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the insights table, grading the latest ads as Bad, Average, Interesting or Good deals.

    An ad earns one point each for a mileage more than 50000 below the mean for its make and model,
    a price more than 4000 below, and a year more than 3 above. A rerun overwrites the table.
    """
    path = output_dir or scratch_path(spark, "insights")
    with scratch_scope(spark):
        return write_table(graded_ads(spark, data_dir), path)


def insights_preview(spark: SparkSession, data_dir: str, rows: int = 200) -> DataFrame:
    """Return the first `rows` insights ordered by id, grading only those ads."""
    raw_ads = read_table(spark, data_dir, "raw_ads")
    first_ids = raw_ads.select("unique_id").distinct().orderBy("unique_id").limit(rows)
    preview_ads = raw_ads.filter(
        col("unique_id") <= first_ids.agg(F.max("unique_id")).scalar()
    )
    return grade(
        get_latest_ads(preview_ads, SHORT_COLUMNS),
        DEAL_SCORECARD,
        _current_means(raw_ads),
    ).orderBy("unique_id")


def ad_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three baseline means and three scores that determine each ad's grade."""
    scored = scored_ads(spark, data_dir)
    return scored.select(
        "unique_id", *DEAL_SCORECARD.mean_columns, *DEAL_SCORECARD.score_columns
    )


def ad_scores_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and grade ads, awarding no point when the value or its mean is missing."""
    scored = scored_ads(
        spark, data_dir, DEAL_SCORECARD.treating(MissingValuePolicy.GUARDED)
    )
    return scored.select("unique_id", *DEAL_SCORECARD.score_columns, "deal")


def ad_scores_zero_as_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and grade ads, treating an ad's own 0 as valid, so a price of 0 counts as cheap."""
    scored = scored_ads(
        spark, data_dir, DEAL_SCORECARD.treating(MissingValuePolicy.ZERO_AS_VALUE)
    )
    return scored.select("unique_id", *DEAL_SCORECARD.score_columns, "deal")
