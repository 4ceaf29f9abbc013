"""Fair price estimation and detection of suspicious bargains."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    log,
    percentile_approx,
    when,
)

from forecourt.cars import (
    DEAL_SCORECARD,
    METRICS,
    MODEL,
    get_latest_ads,
    is_highly_graded,
)
from forecourt.functions.values import clamp, null_if_zero
from forecourt.learning.additive import AdditiveModel, Term
from forecourt.learning.evaluation import (
    select_evaluation_ads,
    is_held_out,
    write_report,
)
from forecourt.learning.features import (
    mileage_band,
    plausible_mileage,
    plausible_year,
    positive_price,
)
from forecourt.operators.baseline import baseline
from forecourt.operators.regression import fit_two_predictor_regression
from forecourt.operators.scoring import score
from forecourt.schemas import GRADING_COLUMNS
from forecourt.scratch import materialize, scratch_path, scratch_scope
from forecourt.sources.tables import read_table, write_table

# Terms of the log-price model: main effects first, then smaller corrections.
PRICE_TERMS = (
    Term(("built",), clip=3.0),
    Term(("mileage_band", "has_year"), clip=2.0),
    Term(("make",), clip=1.0),
    Term(("make", "model"), clip=1.0),
    Term(("built", "mileage_band"), clip=0.3),
    Term(("make", "model", "generation"), clip=0.3),
    Term(("fuel", "transmission"), clip=0.3),
)

_YEARS_PER_GENERATION = 4
_MAX_EXPONENT = 700.0

# Fractions of the fair price below which a price looks like a placeholder or a monthly instalment.
_TOKEN_PRICE_RATIO = 0.004
_INSTALMENT_PRICE_RATIO = 0.06
_OUTLIER_STDDEVS = 4
_MIN_STDDEV = 0.1
_IQR_TO_STDDEV_RATIO = 1.349
_FEATURE_PRESENCE_COLUMNS = ("has_year", "has_mileage")


def _with_features(ads: DataFrame) -> DataFrame:
    year = plausible_year()
    return ads.withColumns(
        {
            "built": year,
            "has_year": year.isNotNull(),
            "generation": floor(year / _YEARS_PER_GENERATION),
            "mileage_band": mileage_band(),
        }
    )


@dataclass(frozen=True)
class PriceModel:
    """Predicts a car's fair price from its make, model, year, mileage, fuel and transmission."""

    log_price: AdditiveModel

    @classmethod
    def fit(cls, ads: DataFrame, path: str) -> PriceModel:
        """Fit on ads with a positive price and save the model to `path`."""
        training_ads = _with_features(ads).withColumn(
            "log_price", log(positive_price())
        )
        return cls(AdditiveModel.fit(training_ads, "log_price", PRICE_TERMS, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        return cls(AdditiveModel.load(spark, path))

    def predict(self, ads: DataFrame) -> DataFrame:
        """Add `fair_price`, which is always finite and positive."""
        predictions = self.log_price.predict(_with_features(ads), "log_price")
        exponent = clamp(col("log_price"), -_MAX_EXPONENT, _MAX_EXPONENT)
        return predictions.select(*ads.columns, exp(exponent).alias("fair_price"))


def _load_ads_with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["record_id", *GRADING_COLUMNS, "fuel", "transmission"]
    ads = get_latest_ads(read_table(spark, data_dir, "raw_ads"), columns)
    return materialize(ads.withColumn("held_out", is_held_out()))


def depreciation_by_model(
    spark: SparkSession, data_dir: str, min_ads: int = 20
) -> DataFrame:
    """Regress log price on year and mileage for each car model with at least `min_ads` ads.

    The intercept corresponds to a car built in 2000 with zero mileage.
    """
    valid_ads = (
        get_latest_ads(read_table(spark, data_dir, "raw_ads"))
        .withColumns(
            {
                "price": positive_price(),
                "year": plausible_year(),
                "mileage": plausible_mileage(),
            }
        )
        .dropna(subset=GRADING_COLUMNS)
    )
    predictors = {
        "per_year": col("year") - 2000,
        "per_10000_km": col("mileage") / 10000,
    }
    coefficients = fit_two_predictor_regression(
        valid_ads, MODEL, log("price"), predictors
    )
    return coefficients.withColumnRenamed("rows", "ads").filter(col("ads") >= min_ads)


def fair_price_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate a fair price for each current ad, excluding held-out ads from training.

    Writes the `model`, the `estimates` and a `report` to `output_dir`. The report compares the
    median relative error on held-out ads with that of a mean-price baseline.
    """
    path = output_dir or scratch_path(spark, "fair-price")
    with scratch_scope(spark):
        ads = _load_ads_with_holdout(spark, data_dir)
        model = PriceModel.fit(ads.filter(~col("held_out")), f"{path}/model")
        predictions = model.predict(ads).select(
            "unique_id", *MODEL, "price", "held_out", "fair_price"
        )
        estimates = write_table(predictions, f"{path}/estimates")

        def median_relative_error(prediction_col: str) -> Column:
            return percentile_approx(F.abs(col(prediction_col) / col("price") - 1), 0.5)

        write_report(
            select_evaluation_ads(estimates, ads, positive_price()),
            f"{path}/report",
            median_error=median_relative_error("fair_price"),
            median_error_of_mean=median_relative_error("group_mean"),
        )
    return estimates.select("unique_id", "held_out", "fair_price")


def _compute_outlier_thresholds(priced_ads: DataFrame) -> DataFrame:
    """Compute the lower `price_ratio` outlier threshold per `_FEATURE_PRESENCE_COLUMNS` group.

    Thresholds are derived from quartiles, which are robust to the outliers being detected.
    """
    quartiles = percentile_approx(log("price_ratio"), [0.25, 0.5, 0.75])
    stddev = (quartiles[2] - quartiles[0]) / _IQR_TO_STDDEV_RATIO
    margin = _OUTLIER_STDDEVS * greatest(stddev, lit(_MIN_STDDEV))
    return priced_ads.groupBy(*_FEATURE_PRESENCE_COLUMNS).agg(
        exp(quartiles[1] - margin).alias("lowest_usual_ratio")
    )


def _quarantine_reason() -> Column:
    ratio = col("price_ratio")
    is_low_outlier = ratio < coalesce("lowest_usual_ratio", lit(0.0))
    return (
        when(is_low_outlier & (ratio < _TOKEN_PRICE_RATIO), "token_price")
        .when(is_low_outlier & (ratio < _INSTALMENT_PRICE_RATIO), "instalment")
        .when(is_low_outlier, "far_below_fair_price")
        .when(
            null_if_zero("price").isNull() & (col("price_score") == 1),
            "point_without_price",
        )
        .when((col("mileage") != 0) & ~col("has_mileage"), "impossible_mileage")
        .when((col("year") != 0) & ~col("has_year"), "impossible_year")
    )


def suspicious_bargains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen Good and Interesting ads, flagging suspicious ones for quarantine with a `reason`.

    Both the fair price and the spread of asking prices around it are estimated from the data; the
    spread is wider when year or mileage is missing. Low price outliers are labelled 'token_price',
    'instalment' or 'far_below_fair_price'. Ads are also quarantined for 'impossible_mileage' or
    'impossible_year'. Missing values are allowed, unless the default for a missing price earned
    the price point ('point_without_price'). Writes the `model`, the outlier thresholds (`limits`),
    all `screened` ads and the ads `released` to users to `output_dir`.
    """
    path = output_dir or scratch_path(spark, "bargains")
    derived_cols = {
        "price_ratio": null_if_zero("price") / col("fair_price"),
        "has_year": plausible_year().isNotNull(),
        "has_mileage": plausible_mileage().isNotNull(),
    }
    with scratch_scope(spark):
        ads = _load_ads_with_holdout(spark, data_dir)
        predictions = PriceModel.fit(ads, f"{path}/model").predict(ads)
        priced_ads = materialize(
            predictions.select(*GRADING_COLUMNS, "fair_price").withColumns(derived_cols)
        )
        thresholds = write_table(
            _compute_outlier_thresholds(priced_ads), f"{path}/limits"
        )
        reason = _quarantine_reason()
        screened = write_table(
            score(priced_ads, DEAL_SCORECARD, baseline(ads, MODEL, METRICS)).filter(
                is_highly_graded()
            )
            # Safe to broadcast: two boolean join keys give at most four rows.
            .join(broadcast(thresholds), list(_FEATURE_PRESENCE_COLUMNS))
            .withColumns({"held_back": reason.isNotNull(), "reason": reason})
            .select(
                *GRADING_COLUMNS,
                "fair_price",
                "price_ratio",
                "deal",
                "held_back",
                "reason",
            ),
            f"{path}/screened",
        )
    write_table(
        screened.filter(~col("held_back")).drop("held_back", "reason"),
        f"{path}/released",
    )
    return screened
