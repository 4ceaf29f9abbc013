"""Track grades over a date range in which both the rows and their baselines change.

A span is a row with a validity interval from `day` (inclusive) to `until` (exclusive).
All days are processed in one query plan, and a row is only regraded daily if its group means vary
enough to change one of its scores.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
)

from forecourt.operators.baseline import group_totals, merge_totals, total_columns
from forecourt.operators.scoring import Scorecard, MissingValuePolicy
from forecourt.operators.skew import (
    join_long_tail,
    join_lookup,
    materialize_if_shuffled,
)
from forecourt.scratch import write_and_measure


def _min_date() -> Column:
    return lit("0001-01-01").cast("date")


def _max_date() -> Column:
    return lit("9999-12-31").cast("date")


def _with_end_date(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    next_start = lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return df.withColumn("until", coalesce(next_start, _max_date()))


def unbounded_spans(df: DataFrame) -> DataFrame:
    """Convert rows to spans that are valid on all dates."""
    return df.withColumns({"day": _min_date(), "until": _max_date()})


def open_ended_spans(spans: DataFrame) -> DataFrame:
    """Return the spans that are still valid after the last day."""
    return spans.filter(col("until") == _max_date())


def version_spans(
    existing: DataFrame, updates: DataFrame, key: str, version: Sequence[str]
) -> DataFrame:
    """Build spans for each key that receives a newer version, starting from its existing row.

    `updates` must have at most one row per key and `day`, which bounds the window size.
    """
    preceding = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_version = struct(*version)
    history = (
        existing.withColumn("day", _min_date())
        .unionByName(updates)
        .withColumn("_stale", row_version <= F.max(row_version).over(preceding))
        .filter(~col("_stale").eqNullSafe(True))
        .drop("_stale")
    )
    spans = _with_end_date(history, [key])
    return spans.filter((col("day") != _min_date()) | (col("until") != _max_date()))


def daily_total_deltas(spans: DataFrame, card: Scorecard) -> DataFrame:
    """Return the net change in totals per group and `day`: starting spans minus ending spans."""
    boundaries = array(
        struct("day", lit(1).alias("_sign")),
        struct(col("until").alias("day"), lit(-1).alias("_sign")),
    )
    metric_cols = [metric.name for metric in card.metrics]
    events = spans.select(*card.group, *metric_cols, inline(boundaries)).filter(
        ~col("day").isin(_min_date(), _max_date())
    )
    return group_totals(events, [*card.group, "day"], card.metrics, col("_sign"))


class MovingBaseline:
    """Means over time for each group that changes, from `initial_totals` and daily `deltas`."""

    def __init__(self, initial_totals: DataFrame, deltas: DataFrame, card: Scorecard):
        if card.unknowns is not MissingValuePolicy.STAND_IN:
            raise ValueError("a moving baseline needs stand-ins for missing means")
        self._card = card
        window = Window.partitionBy(*card.group).orderBy("day")
        combined = initial_totals.withColumn("day", _min_date()).unionByName(deltas)
        daily_totals = merge_totals(combined, [*card.group, "day"], card.metrics)
        mean_exprs = [
            coalesce(rule.metric.mean(), lit(rule.missing_mean)).alias(
                rule.metric.mean_column
            )
            for rule in card.rules
        ]
        self._steps = write_and_measure(
            _with_end_date(daily_totals, card.group)
            .withColumns(
                {name: F.sum(name).over(window) for name in total_columns(card.metrics)}
            )
            .filter((col("day") != _min_date()) | (col("until") != _max_date()))
            .select(
                *card.group,
                col("day").alias("_from"),
                col("until").alias("_to"),
                *mean_exprs,
            )
        )
        self._ranges = write_and_measure(
            self._steps.frame.groupBy(*card.group).agg(
                *(F.min(name).alias(name) for name in card.mean_columns),
                *(F.max(name).alias(f"_max_{name}") for name in card.mean_columns),
            )
        )

    def wavering(self, df: DataFrame) -> DataFrame:
        """Return the rows with at least one score that changes as the baseline moves."""
        return self._with_wavers(df).filter("_wavers").select(*df.columns)

    def grade_changes(self, spans: DataFrame, key: str) -> DataFrame:
        """Return each key's grade changes by `day`, from `old` (null for a new key) to `new`."""
        card = self._card
        grade = card.grade().alias("new")
        flagged = materialize_if_shuffled(self._with_wavers(spans), self._ranges)
        stable_grades = flagged.filter(~col("_wavers")).select(key, "day", grade)
        unstable_spans = flagged.filter("_wavers").select(*spans.columns)
        daily_grades = (
            join_lookup(unstable_spans, self._steps, card.group, "inner")
            .filter((col("_from") < col("until")) & (col("day") < col("_to")))
            .select(key, greatest("day", "_from").alias("day"), grade)
        )
        return (
            stable_grades.unionByName(daily_grades)
            .withColumn("old", lag("new").over(Window.partitionBy(key).orderBy("day")))
            .filter((col("day") != _min_date()) & ~col("new").eqNullSafe(col("old")))
        )

    def _with_wavers(self, df: DataFrame) -> DataFrame:
        """Add a `_wavers` flag for rows whose scores change as the baseline moves.

        A score is monotonic in its mean, so checking the minimum and maximum means is enough.
        """
        score_changes = []
        for rule in self._card.rules:
            min_mean, max_mean = (
                col(prefix + rule.metric.mean_column) for prefix in ("", "_max_")
            )
            score_changes.append(
                (rule.lead(MissingValuePolicy.STAND_IN, min_mean) > rule.gap)
                != (rule.lead(MissingValuePolicy.STAND_IN, max_mean) > rule.gap)
            )
        is_unstable = reduce(operator.or_, score_changes).eqNullSafe(True)
        return join_long_tail(df, self._ranges, self._card.group).withColumn(
            "_wavers", is_unstable
        )
