"""Upsert selection and the resulting incremental changes to group totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from forecourt.operators.baseline import Metric, group_totals


def old(name: str) -> str:
    """Return the name of the column that holds the pre-update value of `name`."""
    return f"old_{name}"


def select_upserts(
    target_df: DataFrame, source_df: DataFrame, key: str, version: Sequence[str]
) -> DataFrame:
    """Return source rows that are new or at least as recent as the matching target row.

    Both inputs must have one row per key. Null versions sort as oldest. The result includes
    `action` ('inserted' or 'updated') and the target row's values in `old_`-prefixed columns.
    """
    existing_df = target_df.select(
        key,
        *(col(name).alias(old(name)) for name in target_df.columns if name != key),
        lit("updated").alias("action"),
    )
    target_version = struct(*(col(old(name)).alias(name) for name in version))
    return (
        source_df.join(existing_df, key, "left")
        .filter(struct(*version) >= target_version)
        .fillna("inserted", ["action"])
    )


def compute_total_deltas(
    upserts_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the net change in each group's totals: upserted values minus replaced values.

    Deltas are also grouped by the `extra_keys` columns of `upserts_df`.
    """
    columns = [*keys, *(metric.name for metric in metrics)]
    addition = struct(*columns, lit(1).alias("_sign"))
    retraction = struct(
        *(col(old(name)).alias(name) for name in columns), lit(-1).alias("_sign")
    )
    changes = when(col("action") == "updated", array(addition, retraction)).otherwise(
        array(addition)
    )
    signed_df = upserts_df.select(*extra_keys, inline(changes))
    return group_totals(signed_df, [*extra_keys, *keys], metrics, col("_sign"))
