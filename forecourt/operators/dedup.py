"""Deduplication, top-N selection per key, and duplicate key audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc_nulls_last, lit


class DuplicateKeysError(RuntimeError):
    """Raised when a deduplicated table does not contain every key exactly once."""


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in `rank_column`.

    Spark plans a filtered `row_number` as a group limit that also runs before the shuffle, so
    each task shuffles at most `limit` rows per key, regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key by `order_by`, with all its columns."""
    return top_n_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def keep_latest(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key, ordered by the `version` columns; nulls count as oldest.

    End `version` with a tiebreaker column that distinguishes any two different rows. Otherwise
    the result depends on the order in which rows are read.
    """
    return keep_first(rows, keys, [desc_nulls_last(name) for name in version])


def keep_any(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary full row per key. Nondeterministic, so materialize before reusing."""
    return rows.dropDuplicates([key])


def deduplicate_with_counts(rows: DataFrame, sequence_column: str) -> DataFrame:
    """Deduplicate rows ignoring `sequence_column`, returning its minimum and a `copies` count."""
    content_columns = [name for name in rows.columns if name != sequence_column]
    min_column = f"first_{sequence_column}"
    return (
        rows.groupBy(*content_columns)
        .agg(F.min(sequence_column).alias(min_column), count("*").alias("copies"))
        .select(min_column, *content_columns, "copies")
    )


def audit_duplicates(stages: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return the exact distinct and total counts of non-null keys for each stage."""
    counts = [count_distinct(key).alias("distinct_ids"), count(key).alias("sum_ids")]
    audits = [
        rows.agg(lit(stage).alias("stage"), *counts) for stage, rows in stages.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def require_deduplicated(audit: DataFrame, stage: str) -> None:
    """Raise unless `stage` has no duplicate keys and as many distinct keys as every other stage."""
    stages = {row.stage: row for row in audit.collect()}
    if any(row.distinct_ids != stages[stage].sum_ids for row in stages.values()):
        raise DuplicateKeysError(f"keys were lost or doubled: {list(stages.values())}")
