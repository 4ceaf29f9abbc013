"""Tests that skew handling preserves results and distributes hot keys across partitions."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, repeat, spark_partition_id, when

from forecourt.operators.robust import sigma_clipped_means
from forecourt.operators.skew import (
    SLICE_COLUMN,
    join_long_tail,
    join_lookup,
    repartition_evenly,
    running_total,
    split_hot_groups,
)
from forecourt.session import HOT_KEY_ROWS, VALUES_PER_ROW
from tests.helpers import assert_same_rows, physical_plan, isolated_session

ROWS = 3000


def create_skewed_df(spark):
    """Create a DataFrame with key 0 in a third of rows, null in a sixth and rare keys elsewhere."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 499 + 1)
    return spark.range(ROWS, numPartitions=8).select(key.alias("key"), "id")


def names(spark):
    key = when(col("id") < 400, col("id"))
    return spark.range(401).select(key.alias("key"), F.hex("id").alias("name"))


def session_without_coalescing(spark, broadcast_limit):
    return isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
            HOT_KEY_ROWS: "100",
        },
    )


def get_max_partition_size(df):
    return max(Counter(df.select(spark_partition_id()).collect()).values())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(cramped, how):
    df = create_skewed_df(cramped)
    lookup_df = names(cramped)
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_null_safe_join_matches_null_keys(cramped):
    joined_df = join_lookup(
        create_skewed_df(cramped), names(cramped), ["key"], "inner", null_safe=True
    )
    assert joined_df.filter(isnull("key")).count() == ROWS // 6


def test_lookup_is_broadcast_only_within_threshold(spark):
    assert "Broadcast" in physical_plan(
        join_lookup(create_skewed_df(spark), names(spark), ["key"])
    )
    # These names compress to well below the broadcast threshold on disk but exceed it uncompressed.
    large_lookup_df = names(spark).withColumn("name", repeat(lit("x"), 40000))
    assert "Broadcast" not in physical_plan(
        join_lookup(create_skewed_df(spark), large_lookup_df, ["key"])
    )


def test_salting_distributes_hot_key_across_partitions(spark):
    session = session_without_coalescing(spark, "-1")
    assert (
        get_max_partition_size(
            join_lookup(create_skewed_df(session), names(session), ["key"])
        )
        < ROWS / 6
    )


def test_salting_distributes_duplicate_rows_across_partitions(spark):
    session = session_without_coalescing(spark, "-1")
    duplicates_df = session.range(ROWS, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    assert (
        get_max_partition_size(join_lookup(duplicates_df, names(session), ["key"]))
        < ROWS / 3
    )


def test_repartition_evenly_splits_only_hot_keys(spark):
    repartitioned_df = repartition_evenly(
        create_skewed_df(session_without_coalescing(spark, "-1")), ["key"]
    )
    partitions_per_key = Counter(
        key
        for key, _ in set(
            repartitioned_df.select("key", spark_partition_id()).collect()
        )
    )
    assert {key for key in partitions_per_key if partitions_per_key[key] > 1} == {
        0,
        None,
    }
    assert (
        repartitioned_df.count() == ROWS
        and get_max_partition_size(repartitioned_df) < ROWS / 6
    )


def test_long_tail_join_broadcasts_frequent_keys_and_shuffles_rare_keys(spark):
    session = session_without_coalescing(spark, "2k")
    df = create_skewed_df(session)
    lookup_df = names(session)
    joined_df = join_long_tail(df, lookup_df, ["key"])
    plan = physical_plan(joined_df)
    assert "Inner, BuildRight" in plan and "SortMergeJoin" in plan
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("limit", ["2k", "-1"])
def test_long_tail_join_detects_frequent_and_hot_keys_from_lookup_counts(spark, limit):
    df = create_skewed_df(session_without_coalescing(spark, limit))
    lookup_df = df.groupBy("key").count()
    joined_df = join_long_tail(df, lookup_df, ["key"], like=lookup_df, weight="count")
    assert ("Inner, BuildRight" in physical_plan(joined_df)) == (limit == "2k")
    assert get_max_partition_size(joined_df) < ROWS / 6
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


def test_hot_groups_are_split_into_ordered_slices(spark):
    _, sliced_df = split_hot_groups(
        create_skewed_df(session_without_coalescing(spark, "-1")), ["key"], [col("id")]
    )
    slice_ids = [
        row[SLICE_COLUMN]
        for row in sliced_df.filter(col("key") == 0).orderBy("id").collect()
    ]
    assert len(slice_ids) == ROWS // 3 and slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < ROWS / 12


def test_running_total_accumulates_across_slices(cramped):
    groups = {}
    for row in (
        running_total(create_skewed_df(cramped), ["key"], "id", "id")
        .orderBy("id")
        .collect()
    ):
        groups.setdefault(row.key, []).append(row)
    assert sum(map(len, groups.values())) == ROWS
    for rows in groups.values():
        assert [row.running for row in rows] == list(accumulate(row.id for row in rows))
        assert {row.total for row in rows} == {rows[-1].running}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_int_and_long_join_keys_match_with_and_without_broadcast(
    spark, broadcast_limit
):
    session = session_without_coalescing(spark, broadcast_limit)
    df = create_skewed_df(session).withColumn("key", col("key").cast("int"))
    lookup_df = names(session)
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"]), df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("values_per_row", ["10", "100000"])
def test_sigma_clipping_of_large_values_is_independent_of_values_per_row(
    spark, values_per_row
):
    weights = dict.fromkeys(range(1, 21), 1) | {
        2147483647: 1000,
        2147483646: 1000,
        2147483640: 1,
    }
    session = isolated_session(spark, {VALUES_PER_ROW: values_per_row})
    rows = [("a", float(value), weight) for value, weight in weights.items()]
    weighted_df = session.createDataFrame(rows, "key string, value double, weight long")
    assert sigma_clipped_means(weighted_df, ["key"]).collect() == [
        ("a", 2000, 21, 2, 2147483646.5)
    ]
