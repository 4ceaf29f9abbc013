"""Jobs that grade ads against alternatives to the default make and model baseline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, last_day, lit, struct, when

from forecourt.cars import (
    DEAL_SCORECARD,
    METRICS,
    MODEL,
    PRICE,
    RECORD_VERSION,
    get_latest_ads,
)
from forecourt.operators.baseline import (
    merge_total_aggregates,
    baseline,
    group_totals,
    mean_expressions,
    merge_totals,
    trailing_baseline,
)
from forecourt.operators.peers import PeerTolerance, with_peer_mean
from forecourt.operators.robust import compute_medians
from forecourt.operators.scoring import MissingValuePolicy, grade, score
from forecourt.operators.skew import join_long_tail, join_lookup
from forecourt.operators.snapshots import snapshots_as_of, distinct_days
from forecourt.schemas import GRADING_COLUMNS
from forecourt.scratch import (
    materialize,
    write_and_measure,
    scratch_path,
    scratch_scope,
)
from forecourt.sources.tables import read_table, write_partitioned


def _materialize_current_ads(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    raw_ads = read_table(spark, data_dir, "raw_ads")
    return materialize(get_latest_ads(raw_ads, [*GRADING_COLUMNS, *extra_columns]))


def monthly_insights_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month_ends: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill grades as of the end of every month that has a record.

    Each snapshot is one partition. Pass `month_ends` to overwrite only those partitions.
    """
    path = output_dir or scratch_path(spark, "snapshots")
    raw_ads = read_table(spark, data_dir, "raw_ads").select(
        *GRADING_COLUMNS, *RECORD_VERSION
    )
    snapshot_dates = (
        distinct_days(raw_ads, last_day("date")) if month_ends is None else month_ends
    )
    scorecard = replace(DEAL_SCORECARD, group=("as_of", *MODEL))
    with scratch_scope(spark):
        ad_snapshots = snapshots_as_of(
            raw_ads, "unique_id", RECORD_VERSION, snapshot_dates
        ).drop("record_id")
        graded = grade(
            ad_snapshots, scorecard, baseline(ad_snapshots, scorecard.group, METRICS)
        )
        grade_snapshots = graded.select("as_of", "unique_id", "date", "deal")
        return write_partitioned(
            grade_snapshots, path, "as_of", keep_others=month_ends is not None
        )


def trailing_baseline_deals(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Grade each ad against its model's ads in a trailing window of `days` days ending on its date."""
    ads = _materialize_current_ads(spark, data_dir, "date")
    trailing_means = trailing_baseline(ads, MODEL, METRICS, "date", days)
    scored = score(ads, replace(DEAL_SCORECARD, group=(*MODEL, "date")), trailing_means)
    return scored.select("unique_id", *DEAL_SCORECARD.mean_columns, "deal")


def fallback_baseline_deals(
    spark: SparkSession, data_dir: str, min_ads: int = 10
) -> DataFrame:
    """Grade against the model baseline, falling back to the make and then the global baseline.

    A model or make baseline requires at least `min_ads` ads. The baseline is selected once per
    make and model, so the ads themselves are joined only once.
    """
    ads = _materialize_current_ads(spark, data_dir)
    model_totals = write_and_measure(group_totals(ads, MODEL, METRICS))

    def build_baseline_columns(level: str) -> list[Column]:
        ad_count = col("ads").alias("baseline_ads")
        return [
            lit(level).alias("baseline_level"),
            ad_count,
            *mean_expressions(METRICS),
        ]

    make_baseline = merge_totals(model_totals.frame, ["make"], METRICS).select(
        "make", *build_baseline_columns("make")
    )
    global_baseline = (
        model_totals.frame.agg(*merge_total_aggregates(METRICS))
        .select(struct(*build_baseline_columns("all")))
        .scalar()
    )
    use_model_baseline = (
        isnotnull("make") & isnotnull("model") & (col("ads") >= min_ads)
    )
    selected_baseline = (
        when(use_model_baseline, struct(*build_baseline_columns("model")))
        .when(
            col("baseline_ads") >= min_ads, struct(*make_baseline.drop("make").columns)
        )
        .otherwise(global_baseline)
    )
    baselines = (
        join_lookup(
            model_totals.frame, model_totals.reduced_to(make_baseline), ["make"]
        )
        .withColumn("chosen", selected_baseline)
        .select(*MODEL, "chosen.*")
    )
    return join_long_tail(ads, baselines, MODEL, null_safe=True).select(
        "unique_id",
        "baseline_level",
        "baseline_ads",
        DEAL_SCORECARD.grade().alias("deal"),
    )


def median_baseline_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade against exact medians, which are robust to outliers."""
    ads = _materialize_current_ads(spark, data_dir)
    median_columns = [
        col(metric.mean_column).alias(f"median_{metric.name}") for metric in METRICS
    ]
    scored = score(
        ads, DEAL_SCORECARD, compute_medians(ads.dropna(subset=MODEL), MODEL, METRICS)
    )
    return scored.select("unique_id", *median_columns, "deal")


def leave_one_out_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each ad against its model's leave-one-out means, with the default grade in `usual_deal`.

    In a small group, a bargain biases the mean towards its own value, understating the difference.
    """
    ads = _materialize_current_ads(spark, data_dir)
    return (
        join_long_tail(ads, group_totals(ads, MODEL, METRICS), MODEL)
        .withColumns({metric.mean_column: metric.mean() for metric in METRICS})
        .withColumn("usual_deal", DEAL_SCORECARD.grade())
        .withColumns(
            {metric.mean_column: metric.mean_of_others() for metric in METRICS}
        )
        .select(
            "unique_id",
            *DEAL_SCORECARD.mean_columns,
            DEAL_SCORECARD.grade().alias("deal"),
            "usual_deal",
        )
    )


def comparable_ads_price(
    spark: SparkSession, data_dir: str, years: int = 1, kilometres: int = 20000
) -> DataFrame:
    """Score each price against other cars of the same model with a similar year and mileage."""
    raw_ads = read_table(spark, data_dir, "raw_ads")
    valid_ads = get_latest_ads(raw_ads, GRADING_COLUMNS).dropna(subset=MODEL)
    for metric in METRICS:
        valid_ads = valid_ads.filter(col(metric.name) != 0)
    ads_with_peer_mean = with_peer_mean(
        materialize(valid_ads),
        MODEL,
        PRICE,
        PeerTolerance("year", years),
        PeerTolerance("mileage", kilometres),
    )
    rule = DEAL_SCORECARD.rule_for(PRICE)
    is_cheap = rule.lead(MissingValuePolicy.GUARDED, col("peer_mean")) > rule.gap
    return ads_with_peer_mean.select(
        "unique_id",
        "peers",
        col("peer_mean").alias("peer_price"),
        when(is_cheap, 1).otherwise(0).alias("price_score"),
    )
