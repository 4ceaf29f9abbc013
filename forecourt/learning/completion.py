"""Grade ads after imputing missing make, model and year values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from forecourt.cars import DEAL_SCORECARD, METRICS, MODEL, get_latest_ads
from forecourt.functions.values import null_if_zero
from forecourt.learning.features import plausible_mileage, positive_price
from forecourt.learning.titles import apply_rules, learn_rules
from forecourt.learning.years import YearModel
from forecourt.operators.baseline import baseline
from forecourt.operators.scoring import grade
from forecourt.schemas import GRADING_COLUMNS
from forecourt.scratch import materialize, scratch_path, scratch_scope
from forecourt.sources.tables import read_table, write_table


def _impute_names(ads: DataFrame, min_reliability: float) -> DataFrame:
    """Impute make and model from a reliable title rule, unless it contradicts an existing value."""
    has_labels = isnotnull("make") & isnotnull("model")
    labelled = ads.filter(has_labels)
    is_reliable = (col("cue") != "") & (col("reliability") >= min_reliability)
    rules = learn_rules(labelled, "title_chunk", MODEL).filter(is_reliable)

    can_impute = isnotnull("reliability")
    for name in MODEL:
        can_impute &= isnull(name) | (col(name) == col(f"predicted_{name}"))
    imputed_cols = {
        name: coalesce(name, when(can_impute, col(f"predicted_{name}")))
        for name in MODEL
    }
    predictions = apply_rules(
        ads.filter(~has_labels), "unique_id", "title_chunk", rules
    )
    predictions = predictions.withColumns({**imputed_cols, "names_guessed": can_impute})
    return labelled.select(
        *GRADING_COLUMNS, lit(False).alias("names_guessed")
    ).unionByName(predictions.select(*GRADING_COLUMNS, "names_guessed"))


def _impute_year(ads: DataFrame, model: YearModel) -> DataFrame:
    has_predictor = plausible_mileage().isNotNull() | positive_price().isNotNull()
    can_impute = null_if_zero("year").isNull() & has_predictor
    year = when(can_impute, F.round("estimated_year").cast("int")).otherwise(
        col("year")
    )
    imputed = model.predict(ads).withColumns({"year": year, "year_guessed": can_impute})
    return imputed.drop("estimated_year")


def completed_deal_insights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_reliability: float = 0.6,
) -> DataFrame:
    """Grade each current ad after imputing missing make and model (from its title) and year.

    `names_guessed` and `year_guessed` flag imputed values. These never overwrite known values
    and are excluded from the baseline, so the grades of complete ads are unchanged.
    """
    path = output_dir or scratch_path(spark, "completed")
    raw_ads = read_table(spark, data_dir, "raw_ads")
    with scratch_scope(spark):
        ads = materialize(get_latest_ads(raw_ads, [*GRADING_COLUMNS, "title_chunk"]))
        year_model = YearModel.fit(
            ads.select(*GRADING_COLUMNS), scratch_path(spark, "model")
        )
        with_names = materialize(_impute_names(ads, min_reliability))
        imputed = _impute_year(with_names, year_model)
        return write_table(
            grade(imputed, DEAL_SCORECARD, baseline(ads, MODEL, METRICS)), path
        )
