"""Reports on data quality and grade reliability."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    isnull,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from forecourt.cars import (
    DEAL_SCORECARD,
    GRADED_VALUES,
    GRADES,
    METRICS,
    MODEL,
    RECORD_VERSION,
    get_latest_ads,
)
from forecourt.functions.values import null_if_zero
from forecourt.operators.baseline import (
    group_totals,
    mean_expressions,
    total_aggregates,
)
from forecourt.operators.indices import chained_index, monthly_ratios, relative_levels
from forecourt.operators.scoring import MissingValuePolicy, score, with_group_means
from forecourt.schemas import GRADING_COLUMNS
from forecourt.scratch import materialize
from forecourt.sources.tables import read_table

SWEEP_THRESHOLDS = {
    "mileage": (25000, 50000, 75000),
    "price": (2000, 4000, 6000),
    "year": (2, 3, 4),
}


def _current_grading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grading inputs of the latest ads.

    Ids are omitted because they account for most of the bytes and are not needed for counts.
    """
    return get_latest_ads(read_table(spark, data_dir, "raw_ads"), GRADED_VALUES)


def _ads_per_grade() -> list[Column]:
    """Build aggregates that pivot the counts in `ads` into one column per `deal` grade."""
    return [
        F.sum(when(col("deal") == grade, col("ads")).otherwise(0)).alias(grade.lower())
        for grade in GRADES
    ]


def _count_ads(df: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Count ads per group, adding a zero-count row so that empty input still produces totals."""
    counts = df.groupBy(*group_columns).agg(count("*").alias("ads"))
    zero_row = df.sparkSession.range(1, numPartitions=1).toDF("ads")
    return counts.unionByName(zero_row, allowMissingColumns=True)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric columns per make: null, zero and known counts, and the range of known values."""
    profiles = [
        struct(
            lit(name).alias("metric"),
            count_if(isnull(name)).alias("null_values"),
            count_if(col(name) == 0).alias("zero_values"),
            count(null_if_zero(name)).alias("known_values"),
            F.min(null_if_zero(name)).cast("double").alias("min_known"),
            F.max(null_if_zero(name)).cast("double").alias("max_known"),
        )
        for name in ("mileage", "price", "year", "doors")
    ]
    return (
        get_latest_ads(read_table(spark, data_dir, "raw_ads"))
        .groupBy("make")
        .agg(array(*profiles).alias("profiles"))
        .select("make", inline("profiles"))
    )


def scoring_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ads by their grades under the three missing-value policies."""
    policies = {
        "main_deal": MissingValuePolicy.STAND_IN,
        "guarded_deal": MissingValuePolicy.GUARDED,
        "zero_deal": MissingValuePolicy.ZERO_AS_VALUE,
    }
    grade_columns = [
        DEAL_SCORECARD.treating(policy).grade().alias(name)
        for name, policy in policies.items()
    ]
    return (
        with_group_means(_current_grading_values(spark, data_dir), DEAL_SCORECARD)
        .groupBy(*grade_columns)
        .agg(
            count("*").alias("ads"),
            count_if(null_if_zero("price").isNull()).alias("unpriced_ads"),
        )
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    gaps: Mapping[str, Sequence[int]] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Return the grade distribution for every combination of thresholds in `gaps`.

    Ads are aggregated once, by the number of thresholds they exceed for each metric. Only that
    small aggregate is then exploded across the combinations.
    """
    exceeded_counts = []
    for rule in DEAL_SCORECARD.rules:
        advantage = rule.lead(DEAL_SCORECARD.unknowns)
        exceeded_flags = (
            when(advantage > threshold, 1).otherwise(0)
            for threshold in set(gaps[rule.metric.name])
        )
        exceeded_counts.append(sum(exceeded_flags).alias(f"{rule.metric.name}_cleared"))
    grid = _count_ads(
        with_group_means(_current_grading_values(spark, data_dir), DEAL_SCORECARD),
        *exceeded_counts,
    )

    scores = []
    for metric in METRICS:
        thresholds = posexplode(lit(sorted(set(gaps[metric.name]))))
        grid = grid.select(
            "*", thresholds.alias(f"{metric.name}_rank", f"{metric.name}_gap")
        )
        scores.append(
            (col(f"{metric.name}_cleared") > col(f"{metric.name}_rank")).cast("int")
        )
    return (
        grid.withColumn("deal", DEAL_SCORECARD.grade_of(scores))
        .groupBy(*(f"{metric.name}_gap" for metric in METRICS))
        .agg(*_ads_per_grade())
    )


def grade_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ads by grade and by whether each metric could be compared with a baseline.

    A metric's state is 'no_value' if its value is missing, 'no_baseline' if make or model is null,
    'alone' if no other ad of the model has a value, and 'compared' otherwise.
    """
    ads = materialize(_current_grading_values(spark, data_dir))
    count_columns = [metric.count_column for metric in METRICS]
    model_stats = group_totals(ads, MODEL, METRICS).select(
        *MODEL, *count_columns, *mean_expressions(METRICS)
    )
    state_columns = [
        when(null_if_zero(metric.name).isNull(), "no_value")
        .when(isnull(metric.count_column), "no_baseline")
        .when(col(metric.count_column) == 1, "alone")
        .otherwise("compared")
        .alias(f"{metric.name}_state")
        for metric in METRICS
    ]
    return (
        score(ads, DEAL_SCORECARD, model_stats)
        .groupBy("deal", *state_columns)
        .agg(count("*").alias("ads"))
    )


def deal_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the grade distribution per model, per make and overall, as indicated by `level`."""
    level = when(grouping("make") == 1, "all").when(grouping("model") == 1, "make")
    return (
        _count_ads(
            score(_current_grading_values(spark, data_dir), DEAL_SCORECARD),
            *MODEL,
            "deal",
        )
        .rollup(*MODEL)
        .agg(
            level.otherwise("model").alias("level"),
            F.sum("ads").alias("ads"),
            *_ads_per_grade(),
        )
        .filter((col("ads") > 0) | (col("level") == "all"))
        .select("level", *MODEL, "ads", *(grade.lower() for grade in GRADES))
    )


def fragile_grades(
    spark: SparkSession, data_dir: str, errors: float = 1.96
) -> DataFrame:
    """Find ads whose grade is sensitive to sampling error in their model's means.

    `worst_deal` and `best_deal` are the grades with every mean shifted by `errors` standard errors
    against the ad or in its favour. A mean of fewer than two values is not shifted.
    """
    ads = materialize(
        get_latest_ads(read_table(spark, data_dir, "raw_ads"), GRADING_COLUMNS)
    )
    margin_columns = {
        rule: f"{rule.metric.name}_margin" for rule in DEAL_SCORECARD.rules
    }
    margin_exprs = []
    for rule, name in margin_columns.items():
        value = null_if_zero(rule.metric.name)
        variance_of_mean = coalesce(try_divide(var_samp(value), count(value)), lit(0.0))
        margin_exprs.append((errors * sqrt(variance_of_mean)).alias(name))
    model_stats = ads.groupBy(*MODEL).agg(*total_aggregates(METRICS), *margin_exprs)

    def grade_with_margin(sign: int) -> Column:
        conditions = (
            r.lead(DEAL_SCORECARD.unknowns) + sign * col(m) > r.gap
            for r, m in margin_columns.items()
        )
        return DEAL_SCORECARD.grade_of(
            when(condition, 1).otherwise(0) for condition in conditions
        )

    grade_columns = (
        "deal",
        grade_with_margin(-1).alias("worst_deal"),
        grade_with_margin(1).alias("best_deal"),
    )
    scored = score(
        ads,
        DEAL_SCORECARD,
        model_stats.select(
            *MODEL, *mean_expressions(METRICS), *margin_columns.values()
        ),
    )
    return scored.select("unique_id", *MODEL, *grade_columns).filter(
        "worst_deal != best_deal"
    )


def make_price_index(
    spark: SparkSession, data_dir: str, max_factor: float = 2
) -> DataFrame:
    """Compute a chained monthly price index per make, to show how its baseline goes stale.

    Only ads priced under the same make and model in two consecutive months are included, using the
    latest price in each. A change by a factor of more than `max_factor` is treated as a typo.
    `price_ratio` is the month's geometric mean ratio, and `price_index` is its cumulative product.
    """
    priced_ads = (
        read_table(spark, data_dir, "raw_ads")
        .dropna(subset=MODEL)
        .filter(col("price") > 0)
    )
    ratios = monthly_ratios(priced_ads, ["unique_id", *MODEL], RECORD_VERSION, "price")
    valid_ratios = ratios.filter(col("ratio").between(1 / max_factor, max_factor))
    column_renames = {"items": "ads", "ratio": "price_ratio", "index": "price_index"}
    return chained_index(valid_ratios, "make").withColumnsRenamed(column_renames)


def regional_price_levels(
    spark: SparkSession, data_dir: str, min_price: float = 100
) -> DataFrame:
    """Compute each region's price ratio relative to the same models in all other regions.

    The baseline ignores region, so ads in cheaper regions earn price points more easily. Uses the
    latest ads that have a make, a model, a region and a price of at least `min_price`.
    """
    region_keys = ("country", "region")
    ads = get_latest_ads(
        read_table(spark, data_dir, "raw_ads"), [*MODEL, *region_keys, "price"]
    )
    has_valid_price = (col("price") > 0) & (col("price") >= min_price)
    levels = relative_levels(
        ads.dropna(subset="region").filter(has_valid_price), MODEL, region_keys, "price"
    )
    return levels.toDF(*region_keys, "ads", "models", "price_level")
