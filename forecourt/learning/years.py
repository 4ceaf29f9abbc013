"""Estimate a car's year when it is missing from the ad."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, floor, log

from forecourt.cars import DEAL_SCORECARD, MODEL, PLAUSIBLE_YEARS, YEAR, get_latest_ads
from forecourt.functions.values import clamp
from forecourt.learning.additive import AdditiveModel, Term
from forecourt.learning.evaluation import (
    select_evaluation_ads,
    is_held_out,
    write_report,
)
from forecourt.learning.features import mileage_band, plausible_year, positive_price
from forecourt.schemas import GRADING_COLUMNS
from forecourt.scratch import materialize, scratch_path, scratch_scope
from forecourt.sources.tables import read_table, write_table

# Expected price from mileage and model alone. Older cars tend to be listed below it.
AGE_AGNOSTIC_PRICE_TERMS = (
    Term(("mileage_band",), clip=3.0),
    Term(("make", "model"), clip=1.0),
)

YEAR_TERMS = (
    Term(("mileage_band",), clip=80.0),
    Term(("price_band", "has_mileage"), clip=20.0),
    Term(("mileage_band", "price_band"), clip=3.0),
    Term(("make", "model"), clip=2.0),
)

_LOG_PRICE_PER_BAND = 0.25
_PRICE_BANDS = (-12, 8)


def _with_features(ads: DataFrame) -> DataFrame:
    return ads.withColumns(
        {
            "built": plausible_year(),
            "mileage_band": mileage_band(),
            "has_mileage": mileage_band().isNotNull(),
            "log_price": log(positive_price()),
        }
    )


def _with_price_band(df: DataFrame, price_model: AdditiveModel) -> DataFrame:
    band = floor((col("log_price") - col("usual")) / _LOG_PRICE_PER_BAND)
    return price_model.predict(df, "usual").withColumn(
        "price_band", clamp(band, *_PRICE_BANDS)
    )


@dataclass(frozen=True)
class YearModel:
    """Predicts a car's year from its mileage, model and deviation from the expected price."""

    ageless_price: AdditiveModel
    built: AdditiveModel

    @classmethod
    def fit(cls, ads: DataFrame, path: str) -> YearModel:
        """Fit on the ads that have a plausible year and save the model to `path`."""
        features_df = _with_features(ads)
        price_model = AdditiveModel.fit(
            features_df, "log_price", AGE_AGNOSTIC_PRICE_TERMS, f"{path}/price"
        )
        banded_df = _with_price_band(features_df, price_model)
        return cls(
            price_model,
            AdditiveModel.fit(banded_df, "built", YEAR_TERMS, f"{path}/built"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> YearModel:
        return cls(
            *(
                AdditiveModel.load(spark, f"{path}/{name}")
                for name in ("price", "built")
            )
        )

    def predict(self, ads: DataFrame) -> DataFrame:
        """Add `estimated_year`, clamped to the plausible range and independent of the ad's `year`."""
        banded_df = _with_price_band(_with_features(ads), self.ageless_price)
        estimate = clamp(col("estimate"), *PLAUSIBLE_YEARS).alias("estimated_year")
        return self.built.predict(banded_df, "estimate").select(*ads.columns, estimate)


def estimate_unknown_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the year of every current ad, using a model trained without the held-out ads.

    Writes the `model`, the `estimates` and a `report` to `output_dir`. The report compares the mean
    absolute error on held-out ads with a mean-year baseline. It also counts the `year_points` that
    the estimates would earn in grading, and how many of those the actual year also earns.
    """
    path = output_dir or scratch_path(spark, "years")
    with scratch_scope(spark):
        ads = get_latest_ads(
            read_table(spark, data_dir, "raw_ads"), ["record_id", *GRADING_COLUMNS]
        )
        ads = materialize(
            ads.withColumns({"held_out": is_held_out(), "year": plausible_year()})
        )
        model = YearModel.fit(ads.filter(~col("held_out")), f"{path}/model")
        predictions = model.predict(ads).select(
            "unique_id", *MODEL, "year", "held_out", "estimated_year"
        )
        estimates = write_table(predictions, f"{path}/estimates")
        estimate_earns_point, actual_earns_point = (
            F.round(year_column) - col("group_mean") > DEAL_SCORECARD.rule_for(YEAR).gap
            for year_column in ("estimated_year", "year")
        )
        write_report(
            select_evaluation_ads(estimates, ads, col("year")),
            f"{path}/report",
            mean_error=avg(F.abs(col("estimated_year") - col("year"))),
            mean_error_of_mean=avg(F.abs(col("group_mean") - col("year"))),
            year_points=count_if(estimate_earns_point),
            deserved_year_points=count_if(estimate_earns_point & actual_earns_point),
        )
    return estimates.select("unique_id", "held_out", "estimated_year")
