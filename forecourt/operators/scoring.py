"""Score rows against their group means and map the total score to a grade."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, isnotnull, lit, when

from forecourt.functions.values import null_if_zero
from forecourt.operators.baseline import Metric, baseline
from forecourt.operators.skew import join_long_tail
from forecourt.scratch import SizedTable, materialize


class MissingValuePolicy(Enum):
    """How scoring handles missing values and missing group means."""

    STAND_IN = "stand_in"
    """Impute both with the rule's defaults, which can earn a point in extreme groups."""

    GUARDED = "guarded"
    """Never award a point when the value or the mean is missing."""

    ZERO_AS_VALUE = "zero_as_value"
    """Treat 0 as a valid value, and award no points if any of the group's means is missing."""


@dataclass(frozen=True)
class ScoringRule:
    """Award one point to a row that beats its group mean by more than `gap`."""

    metric: Metric
    gap: float
    lower_is_better: bool = True
    unknown_value: float | None = None
    missing_mean: float = 0

    @property
    def score_column(self) -> str:
        return f"{self.metric.name}_score"

    def mean_or_stand_in(self) -> Column:
        return coalesce(self.metric.mean_column, lit(float(self.missing_mean)))

    def lead(self, policy: MissingValuePolicy, mean: Column | None = None) -> Column:
        """Return the margin by which a row beats its group mean or `mean`; null if undefined."""
        name = self.metric.name
        should_impute = policy is MissingValuePolicy.STAND_IN
        value = (
            null_if_zero(name) if policy is MissingValuePolicy.GUARDED else col(name)
        )
        if should_impute and self.unknown_value is not None:
            value = coalesce(null_if_zero(name), lit(self.unknown_value))
        if mean is None:
            mean = (
                self.mean_or_stand_in()
                if should_impute
                else col(self.metric.mean_column)
            )
        return mean - value if self.lower_is_better else value - mean


def label(points: Column, labels: Sequence[str], default: str | None = None) -> Column:
    """Return the label at zero-based index `points`, or `default` if it is out of range."""
    return coalesce(get(lit(list(labels)), points), lit(default))


@dataclass(frozen=True)
class Scorecard:
    """Scoring configuration: grouping columns, scoring rules and a label for each total score."""

    group: tuple[str, ...]
    rules: tuple[ScoringRule, ...]
    labels: tuple[str, ...]
    unknowns: MissingValuePolicy = MissingValuePolicy.STAND_IN
    default_label: str | None = None
    grade_column: str = "deal"

    @property
    def metrics(self) -> list[Metric]:
        return [rule.metric for rule in self.rules]

    @property
    def mean_columns(self) -> list[str]:
        return [metric.mean_column for metric in self.metrics]

    @property
    def score_columns(self) -> list[str]:
        return [rule.score_column for rule in self.rules]

    def rule_for(self, metric: Metric) -> ScoringRule:
        return self.rules[self.metrics.index(metric)]

    def treating(self, policy: MissingValuePolicy) -> Scorecard:
        return replace(self, unknowns=policy)

    def scores(self) -> dict[str, Column]:
        """Return a 0/1 score expression per rule. The input must include `mean_columns`."""
        conditions = [rule.lead(self.unknowns) > rule.gap for rule in self.rules]
        if self.unknowns is MissingValuePolicy.ZERO_AS_VALUE:
            has_all_means = reduce(operator.and_, map(isnotnull, self.mean_columns))
            conditions = [has_all_means & cond for cond in conditions]
        return {
            name: when(cond, 1).otherwise(0)
            for name, cond in zip(self.score_columns, conditions)
        }

    def grade_of(self, scores: Iterable[Column]) -> Column:
        return label(reduce(operator.add, scores), self.labels, self.default_label)

    def grade(self) -> Column:
        """Return the grade expression. The input must include `mean_columns`."""
        return self.grade_of(self.scores().values())


def with_group_means(
    df: DataFrame, card: Scorecard, means: DataFrame | SizedTable | None = None
) -> DataFrame:
    """Left join the group `means` to each row, computing them from `df` if not provided.

    Rows with a null group key or no match in `means` are kept with null means.
    """
    if means is None:
        df = materialize(df)
        means = baseline(df, card.group, card.metrics)
    return join_long_tail(df, means, card.group)


def score(
    df: DataFrame, card: Scorecard, means: DataFrame | SizedTable | None = None
) -> DataFrame:
    """Add the group means, per-rule scores and grade to each row."""
    scored = with_group_means(df, card, means).withColumns(card.scores())
    return scored.withColumn(
        card.grade_column, card.grade_of(map(col, card.score_columns))
    )


def grade(
    df: DataFrame, card: Scorecard, means: DataFrame | SizedTable | None = None
) -> DataFrame:
    """Add only the grade column, without the intermediate means and scores."""
    return score(df, card, means).select(*df.columns, card.grade_column)
