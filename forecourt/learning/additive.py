"""Stagewise additive regression with one lookup table of effects per term."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from forecourt.functions.values import clamp
from forecourt.operators.skew import join_long_tail, materialize_if_shuffled
from forecourt.scratch import SizedTable, write_and_measure
from forecourt.sources.tables import write_measured, write_table

_PRIOR_ROWS = 2


@dataclass(frozen=True)
class Term:
    """A model term with one effect per combination of `keys`, treating null as its own category.

    Residuals are clipped to [-clip, clip] to limit the influence of outliers.
    """

    keys: tuple[str, ...]
    clip: float


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus effect tables, each fitted to the residuals of the preceding terms.

    Effects with few training rows are shrunk towards 0, and unseen key combinations contribute 0.
    A rare car model therefore falls back to its make, and missing values need no imputation.
    """

    intercept: float
    effects: Sequence[SizedTable]

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, terms: Sequence[Term], path: str
    ) -> AdditiveModel:
        """Fit on rows with a non-null `target`, using one scan per term, and save to `path`."""
        features = dict.fromkeys(key for term in terms for key in term.keys)
        df = df.select(target, *features).dropna(subset=target)
        mean = coalesce(avg(target), lit(0.0))
        summary = df.agg(mean.alias("intercept"), lit(len(terms)).alias("terms"))
        intercept = write_table(summary, f"{path}/summary").first().intercept

        effects = []
        fitted = df.withColumn("_estimate", lit(intercept))
        residual = col(target) - col("_estimate")
        for index, term in enumerate(terms):
            if effects:
                fitted = _add_effect(fitted, effects[-1], "_estimate")
            clipped = clamp(residual, -term.clip, term.clip)
            effect = (F.sum(clipped) / (count("*") + _PRIOR_ROWS)).alias("effect")
            table = fitted.groupBy(*term.keys).agg(effect)
            effects.append(write_measured(table, f"{path}/term-{index}"))
        return cls(intercept, effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AdditiveModel:
        summary = spark.read.parquet(f"{path}/summary").first()
        tables = [
            spark.read.parquet(f"{path}/term-{index}") for index in range(summary.terms)
        ]
        return cls(summary.intercept, [write_and_measure(table) for table in tables])

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add the model's prediction as the column `prediction_col`."""
        df = df.withColumn(prediction_col, lit(self.intercept))
        for table in self.effects:
            df = _add_effect(df, table, prediction_col)
        return df


def _add_effect(df: DataFrame, effects: SizedTable, prediction_col: str) -> DataFrame:
    join_keys = [name for name in effects.frame.columns if name != "effect"]
    predictions = (
        join_long_tail(df, effects, join_keys, null_safe=True)
        .withColumn(prediction_col, col(prediction_col) + coalesce("effect", lit(0.0)))
        .drop("effect")
    )
    return materialize_if_shuffled(predictions, effects)
