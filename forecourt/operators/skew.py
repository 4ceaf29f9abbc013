"""Skew-aware joins and ordered windows that stay parallel when the data has hot keys."""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from forecourt.scratch import SizedTable, materialize, write_and_measure
from forecourt.session import broadcast_limit, hot_key_rows, shuffle_partitions

SLICE_COLUMN = "_slice"

_SAMPLES_PER_HOT_KEY = 100
_HOT_KEYS_PER_PARTITION = 2
# Hash partitioning only distributes salted rows evenly if there are several splits per task.
_SPLITS_PER_TASK = 8


def _estimate_key_sizes(
    rows: DataFrame, keys: Sequence[str], weight: str | None
) -> DataFrame:
    """Estimate the row count (`_size`) per key from a small sample.

    The estimate only affects data distribution, never correctness. If `weight` names a column
    of pre-aggregated counts, it is summed instead.
    """
    if weight:
        return rows.groupBy(*keys).agg(F.sum(weight).alias("_size"))
    sample_rate = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_rows(rows.sparkSession))
    sampled = rows.select(*keys).sample(fraction=sample_rate, seed=0)
    return sampled.groupBy(*keys).agg((count("*") / sample_rate).alias("_size"))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str | Column], weight: str | None = None
) -> DataFrame | None:
    """Return the hash and split count (`_pieces`) of each key that is too large for one task.

    The result is bounded by the partition count, so it is safe to broadcast. Any key beyond that
    bound has fewer rows than an average partition. Returns None if there are no hot keys.
    """
    spark = rows.sparkSession
    threshold = hot_key_rows(spark)
    num_partitions = shuffle_partitions(spark)
    hot_key_sizes = (
        _estimate_key_sizes(
            rows.withColumn("_key_hash", xxhash64(*keys)), ["_key_hash"], weight
        )
        .filter(col("_size") > threshold)
        .orderBy(desc("_size"))
        .take(_HOT_KEYS_PER_PARTITION * num_partitions)
    )
    if not hot_key_sizes:
        return None
    rows_per_task = max(
        threshold, sum(size for _, size in hot_key_sizes) / num_partitions
    )
    values_sql = ", ".join(
        f"({key_hash}L, {math.ceil(_SPLITS_PER_TASK * size / rows_per_task)})"
        for key_hash, size in hot_key_sizes
    )
    return broadcast(spark.sql(f"VALUES {values_sql} AS hot(_key_hash, _pieces)"))


def fits_broadcast(table: SizedTable) -> bool:
    return table.bytes <= broadcast_limit(table.frame.sparkSession)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    equal = (lambda a, b: a.eqNullSafe(b)) if null_safe else operator.eq
    condition = reduce(
        operator.and_, (equal(col(key), col(aliases[key])) for key in keys)
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _with_split_counts(
    rows: DataFrame, keys: Sequence[str | Column], hot_keys: DataFrame
) -> DataFrame:
    joined = rows.withColumn("_key_hash", xxhash64(*keys)).join(
        hot_keys, "_key_hash", "left"
    )
    return joined.drop("_key_hash").fillna(1, ["_pieces"])


def _with_salt(
    rows: DataFrame, keys: Sequence[str | Column], hot_keys: DataFrame
) -> DataFrame:
    """Add a hash-based `_salt` that, unlike a random salt, is stable across task retries.

    The hash includes the partition ID to spread exact duplicates across salt values.
    """
    hash_cols = [
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    salt = pmod(xxhash64(*hash_cols, spark_partition_id()), col("_pieces"))
    return (
        _with_split_counts(rows, keys, hot_keys)
        .withColumn("_salt", salt.cast("int"))
        .drop("_pieces")
    )


def repartition_evenly(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, salting hot keys to spread them over several partitions."""
    num_partitions = shuffle_partitions(rows.sparkSession)
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.repartition(num_partitions, *keys)
    return (
        _with_salt(rows, keys, hot_keys)
        .repartition(num_partitions, *keys, "_salt")
        .drop("_salt")
    )


def _cast_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to the common types of both sides, so equal keys have equal hashes."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return [col(field.name).cast(field.dataType) for field in common_schema]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    like: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a `lookup` that has few rows per key but may have many keys.

    If the lookup's measured size is within `spark.sql.autoBroadcastJoinThreshold`, it is broadcast
    and `rows` is not shuffled. Otherwise a sort-merge join is used: hot keys are salted and their
    lookup rows are replicated for each salt value. Detecting hot keys reads `rows` a second time,
    so it should be cheap to scan. If not, pass a cheaper DataFrame with a similar key distribution
    as `like`. If that DataFrame is pre-aggregated, `weight` names its row count column.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join cannot be of type {how}")
    if not isinstance(lookup, SizedTable):
        lookup = write_and_measure(lookup)
    if fits_broadcast(lookup):
        return _join(rows, broadcast(lookup.frame), keys, how, null_safe)
    right = lookup.frame
    cast_keys = _cast_join_keys(rows, right, keys)
    hot_keys = find_hot_keys(rows if like is None else like, cast_keys, weight)
    if hot_keys is not None:
        salts = explode(sequence(lit(0), col("_pieces") - 1))
        rows = _with_salt(rows, cast_keys, hot_keys)
        right = (
            _with_split_counts(right, cast_keys, hot_keys)
            .withColumn("_salt", salts)
            .drop("_pieces")
        )
        keys = [*keys, "_salt"]
    # Without the hint, Spark would use the compressed size and might still broadcast the lookup.
    return _join(rows, right.hint("merge"), keys, how, null_safe).drop("_salt")


def _frequent_lookup_entries(
    rows: DataFrame, lookup: SizedTable, keys: Sequence[str], weight: str | None
) -> SizedTable | None:
    """Return a broadcastable subset of `lookup` for the most frequent keys in `rows`, or None."""
    max_keys = (
        lookup.rows * broadcast_limit(rows.sparkSession) // (2 * lookup.bytes + 1)
    )
    if max_keys <= 0:
        return None
    # Fewer than `max_keys` keys can each account for more than 1 / `max_keys` of the rows.
    sizes = _estimate_key_sizes(rows, keys, weight)
    frequent_keys = sizes.filter(
        col("_size") * max_keys > sizes.agg(F.sum("_size")).scalar()
    )
    entries = write_and_measure(
        _join(lookup.frame, frequent_keys, keys, "semi", null_safe=True)
    )
    return entries if entries.rows and fits_broadcast(entries) else None


def join_long_tail(
    rows: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    null_safe: bool = False,
    like: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Run a left `join_lookup` optimized for a few frequent keys and a long tail of rare ones.

    If the lookup is too large to broadcast, its entries for the most frequent keys are broadcast
    separately, and only rows with the remaining keys are shuffled.
    """
    join = partial(join_lookup, keys=keys, null_safe=null_safe, weight=weight)
    like = rows if like is None else like
    if not isinstance(lookup, SizedTable):
        lookup = write_and_measure(lookup)
    frequent = (
        None
        if fits_broadcast(lookup)
        else _frequent_lookup_entries(like, lookup, keys, weight)
    )
    if frequent is None:
        return join(rows, lookup, like=like)
    long_tail = join(
        join(rows, frequent, how="anti"), lookup, like=join(like, frequent, how="anti")
    )
    return join(rows, frequent, how="inner").unionByName(long_tail)


def materialize_if_shuffled(joined: DataFrame, lookup: SizedTable) -> DataFrame:
    """Materialize a join result for cheap reuse if `lookup` is too large to broadcast."""
    return joined if fits_broadcast(lookup) else materialize(joined, "joined")


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> tuple[DataFrame, DataFrame | None]:
    """Separate regular groups from hot ones, and range-partition the hot ones into slices.

    The second DataFrame is None if there are no hot groups. Its `SLICE_COLUMN` is non-decreasing
    along `order_by`, and tied rows may span several slices. It is materialized because Spark
    resamples the range boundaries each time a plan runs.
    """
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows, None
    is_hot = xxhash64(*keys) == col("_key_hash")
    sliced = (
        rows.join(hot_keys, is_hot, "semi")
        .withColumn(SLICE_COLUMN, spark_partition_id())
        .repartitionByRange(
            shuffle_partitions(rows.sparkSession), *keys, *order_by, SLICE_COLUMN
        )
        .withColumn(SLICE_COLUMN, spark_partition_id())
    )
    return rows.join(hot_keys, is_hot, "anti"), materialize(sliced, "slices")


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Put each slice in its own partition, for windows partitioned by `SLICE_COLUMN`."""
    return sliced.repartitionById(
        shuffle_partitions(sliced.sparkSession), col(SLICE_COLUMN)
    )


def running_total(
    rows: DataFrame, keys: Sequence[str], order_by: str, weight: str
) -> DataFrame:
    """Add the cumulative sum of `weight` as `running`, and its group total as `total`.

    Each slice of a hot group is summed independently, then offset by the preceding slices' totals.
    """

    def with_totals(
        df: DataFrame, partition_cols: Sequence[str], sort_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols)
        cumulative = window.orderBy(sort_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {
                "running": F.sum(weight).over(cumulative),
                "total": F.sum(weight).over(window),
            }
        )

    regular, sliced = split_hot_groups(rows, keys, [col(order_by)])
    result = with_totals(regular, keys, order_by)
    if sliced is None:
        return result
    slice_keys = [*keys, SLICE_COLUMN]
    offsets = with_totals(
        sliced.groupBy(*slice_keys).agg(F.sum(weight).alias(weight)), keys, SLICE_COLUMN
    ).select(*slice_keys, (col("running") - col(weight)).alias("_shift"), "total")
    partial_sums = with_totals(repartition_by_slice(sliced), slice_keys, order_by).drop(
        "total"
    )
    # Safe to broadcast: one row per slice of a hot key, a small multiple of the partition count.
    hot_result = _join(
        partial_sums, broadcast(offsets), slice_keys, "inner", null_safe=True
    )
    hot_result = hot_result.withColumn("running", col("running") + col("_shift"))
    return result.unionByName(hot_result.select(*result.columns))
