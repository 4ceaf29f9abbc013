"""Tests that update batches are merged atomically and idempotently."""

from datetime import date

import pytest

from forecourt.cars import get_latest_ads
from forecourt.plans.updates import (
    AdTable,
    BaselineTable,
    InsightsTable,
    baseline_incremental,
    regrade_after_updates,
)
from forecourt.plans.updates_sql import (
    BASELINE_INCREMENTAL,
    MERGE_AD_UPDATES,
    REGRADE_AFTER_UPDATES,
    FULL_REGRADE,
)
from forecourt.sources.tables import read_table
from forecourt.streaming.latest import LatestAds
from tests.helpers import (
    Stopped,
    assert_same_rows,
    frame,
    run_sql,
    shuffles_stored_rows,
)


def version(message_id, ad_id, day, price):
    return {
        "message_id": message_id,
        "unique_id": ad_id,
        "date": date(2023, 1, day),
        "price": price,
    }


def test_interrupted_merge_leaves_table_unchanged_and_retry_succeeds(
    spark, tmp_path, stops
):
    def collect_prices():
        return sorted(
            map(tuple, table.ads().select("unique_id", "price", "action").collect())
        )

    existing_ads = [version(0, "fresh", 2, 10.0), version(0, "stale", 2, 10.0)]
    updates = [
        version(1, "fresh", 2, None),
        version(2, "stale", 1, 9.0),
        version(3, "new", 1, 8.0),
    ]
    messages_df = frame(spark, "ad_updates", [*updates, version(4, None, 1, 7.0)] * 2)
    table = AdTable(spark, str(tmp_path))
    table.start_from(frame(spark, "raw_ads", existing_ads))

    stops.plan(tmp_path, batch=1)
    with pytest.raises(Stopped):
        table.merge(messages_df)
    assert collect_prices() == [("fresh", 10.0, "kept"), ("stale", 10.0, "kept")]

    table.merge(messages_df)
    expected = [
        ("fresh", None, "updated"),
        ("new", 8.0, "inserted"),
        ("stale", 10.0, "kept"),
    ]
    assert collect_prices() == expected
    assert [row.message_id for row in table.without_id().collect()] == [4]


def test_incremental_baseline_is_idempotent(awkward, tmp_path):
    baseline_incremental(*awkward, str(tmp_path))
    rerun_df = baseline_incremental(*awkward, str(tmp_path))
    assert_same_rows(rerun_df, run_sql(awkward.dir, BASELINE_INCREMENTAL))


def test_regrade_matches_full_recompute_and_emits_changes_once(awkward, tmp_path):
    regrade_after_updates(*awkward, str(tmp_path))
    changes_df = regrade_after_updates(*awkward, str(tmp_path))
    assert_same_rows(changes_df, run_sql(awkward.dir, REGRADE_AFTER_UPDATES))
    insights_df = InsightsTable(awkward.spark, str(tmp_path)).insights()
    assert_same_rows(insights_df, run_sql(awkward.dir, FULL_REGRADE))


def merge_out_of_order_batches(table_cls, data, path):
    """Merge later messages before earlier ones, then replay a third of all messages."""
    table = table_cls(data.spark, str(path))
    table.start_from(get_latest_ads(read_table(*data, "raw_ads")))
    for batch_filter in (
        "message_id >= 2500",
        "message_id < 2500",
        "message_id % 3 = 0",
    ):
        table.merge(read_table(*data, "ad_updates").filter(batch_filter))
    return table


def test_out_of_order_batches_produce_same_ads_and_baseline_as_single_merge(
    awkward, tmp_path
):
    ads_df = (
        merge_out_of_order_batches(AdTable, awkward, tmp_path / "ads")
        .ads()
        .drop("action")
    )
    single_merge_sql = f"SELECT * EXCLUDE action FROM ({MERGE_AD_UPDATES})"
    assert_same_rows(ads_df, run_sql(awkward.dir, single_merge_sql))
    means_df = merge_out_of_order_batches(
        BaselineTable, awkward, tmp_path / "baseline"
    ).baseline()
    assert_same_rows(means_df, run_sql(awkward.dir, BASELINE_INCREMENTAL))


def test_out_of_order_batches_produce_same_grades_as_single_merge(awkward, tmp_path):
    table = merge_out_of_order_batches(InsightsTable, awkward, tmp_path)
    assert_same_rows(table.insights(), run_sql(awkward.dir, FULL_REGRADE))
    assert_same_rows(table.grade_changes(), run_sql(awkward.dir, REGRADE_AFTER_UPDATES))
    assert {row.delivery for row in table.change_log().collect()} == {1, 2}


def test_repeated_merges_do_not_shuffle_stored_rows(cramped, tmp_path):
    table = AdTable(cramped, f"{tmp_path}/ads")
    job = LatestAds(cramped, f"{tmp_path}/stream")
    table.start_from(frame(cramped, "raw_ads", [version(0, "a", 1, 9.0)]))
    for batch_id in range(3):
        batch_df = frame(
            cramped, "ad_updates", [version(batch_id, ad_id, 2, 8.0) for ad_id in "ab"]
        )
        table.merge(batch_df)
        job.apply(job.prepare(batch_df), batch_id)
    result_dfs = [table.ads(), table._updates(batch_df), job.ads()]
    assert not any(map(shuffles_stored_rows, result_dfs))
    assert table.ads().count() == job.ads().count() == 2
