"""Quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Features are text statistics. Spark aggregates their moments per class over all labelled rows. Each
class covariance is shrunk towards the pooled covariance, then towards a scaled identity matrix, and
factorised once. Scoring uses native column expressions built from the inverse Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lit

from forecourt.llm.columns import column, pack_rows, unpack_rows


def _stabilised_ratio_sql(numerator: str, denominator: str, padding: int = 10) -> str:
    """Build SQL for a variance-stabilised ratio. `padding` avoids extremes on short texts."""
    return f"asin(sqrt(({numerator}) / ({denominator} + {padding})))"


# Feature definitions, as SQL expressions over the text measurement columns.
FEATURES = (
    "ln(n_words + 10)",
    "ln((word_chars + 50) / (n_words + 10))",
    "ln((n_words + 40) / (n_lines + 1))",
    _stabilised_ratio_sql("n_symbols", "word_chars"),
    _stabilised_ratio_sql("n_dup_lines", "n_lines", padding=2),
    _stabilised_ratio_sql("n_lines - n_closed_lines", "n_lines", padding=2),
    _stabilised_ratio_sql("n_repeat_words", "n_words"),
    _stabilised_ratio_sql("n_words - n_distinct_words", "n_words"),
    _stabilised_ratio_sql("n_top_word", "n_words"),
    _stabilised_ratio_sql("n_words - n_letter_words", "n_words"),
    _stabilised_ratio_sql("n_upper_words", "n_words"),
)

_MIN_VARIANCE = 1e-6


def _feature_names(features: Sequence[str]) -> list[str]:
    return [f"x{i}" for i in range(len(features))]


def _feature_columns(features: Sequence[str]) -> dict[str, Column]:
    return {
        name: expr(sql).cast("double")
        for name, sql in zip(_feature_names(features), features)
    }


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian. `whitening` is the inverse Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, feature_names: Sequence[str]) -> Column:
        """Return log(prior * density), omitting the constant shared by all classes."""
        centred = [
            f"({name} - {mean!r}D)"
            for name, mean in zip(feature_names, self.mean.tolist())
        ]
        whitened = [
            " + ".join(
                f"{weight!r}D * {value}" for weight, value in zip(row[: i + 1], centred)
            )
            for i, row in enumerate(self.whitening.tolist())
        ]
        mahalanobis = expr(" + ".join(f"pow({value}, 2)" for value in whitened))
        return (
            float(self.log_prior + np.log(np.diag(self.whitening)).sum())
            - mahalanobis / 2
        )


def _class_moments(labelled_df: DataFrame, label: str, features: Sequence[str]) -> dict:
    """Compute the sums of pairwise products of [1, *features] for labels 0 and 1."""
    terms = ["1D", *_feature_names(features)]
    upper = np.triu_indices(len(terms))
    sums = ", ".join(f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper))
    features_df = pack_rows(
        labelled_df, label=column(label).try_cast("int"), **_feature_columns(features)
    )
    valid_df = features_df.filter("label IN (0, 1)").dropna(
        subset=_feature_names(features)
    )
    moments = {}
    for value, products in (
        valid_df.groupBy("label").agg(expr(f"array({sums})")).collect()
    ):
        moments[value] = matrix = np.zeros((len(terms), len(terms)))
        matrix[upper] = matrix.T[upper] = products
    return moments


def _scatter_matrix(moments: np.ndarray) -> np.ndarray:
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with one Gaussian for each label (0 or 1) seen in training."""

    features: Sequence[str]
    classes: dict[int, Gaussian]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        label: str = "quality",
        features: Sequence[str] = FEATURES,
        pooling: float = 0.05,
        shrinkage: float = 0.05,
    ) -> QualityModel:
        """Fit on all rows with measurements and a `label` of 0 or 1, including duplicates.

        `pooling` shrinks each covariance towards the pooled covariance, and `shrinkage` towards a
        spherical covariance in standardised feature space. Constant features and single-row
        classes are supported.
        """
        moments = _class_moments(labelled_df, label, features)
        if not moments:
            return cls(features, {})
        total_moments = sum(moments.values())
        n_rows = total_moments[0, 0]
        pooled_scatter = sum(map(_scatter_matrix, moments.values()))
        variances = np.maximum(
            np.diag(_scatter_matrix(total_moments)) / n_rows, _MIN_VARIANCE
        )

        def fit_gaussian(sums: np.ndarray) -> Gaussian:
            weight = (1 - pooling) * sums[0, 0] + pooling * n_rows
            cov = (
                (1 - pooling) * _scatter_matrix(sums) + pooling * pooled_scatter
            ) / weight
            ridge = shrinkage * np.mean(np.diag(cov) / variances) + _MIN_VARIANCE
            factor = np.linalg.cholesky(
                (1 - shrinkage) * cov + np.diag(ridge * variances)
            )
            return Gaussian(
                np.log(sums[0, 0] / n_rows),
                sums[0, 1:] / sums[0, 0],
                np.linalg.inv(factor),
            )

        return cls(
            features, {value: fit_gaussian(sums) for value, sums in moments.items()}
        )

    def score(self, measurements_df: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, to a DataFrame of text measurements.

        Null and empty texts are scored on their zero counts. A model trained on a single label
        always returns that label, and a model with no training rows returns 0.5. Log odds are
        rounded to six decimal places to hide floating-point differences from summation order.
        Scores depend only on the measurements, and an existing `score` column is overwritten.
        Very long texts get no special handling. Empty input produces an empty result.
        """
        if len(self.classes) < 2:
            return measurements_df.withColumn(
                "score", lit(float(next(iter(self.classes), 0.5)))
            )
        log_p0, log_p1 = (
            self.classes[label].log_density(_feature_names(self.features))
            for label in (0, 1)
        )
        probability = 1 / (1 + exp(F.round(log_p0 - log_p1, 6)))
        return unpack_rows(
            pack_rows(measurements_df, **_feature_columns(self.features)),
            score=probability,
        )
