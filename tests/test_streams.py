"""Tests for the guarantees that running streaming jobs provide to downstream consumers."""

import json
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.cars import METRICS, MODEL
from forecourt.operators.baseline import baseline
from forecourt.plans.exports_sql import EXPORT_REJECTS
from forecourt.plans.feed_sql import FEED_REJECTS
from forecourt.schemas import LINE_ID, Field
from forecourt.sources.messages import MessageSink, from_messages, to_messages
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.graded import (
    InsightOutbox,
    LiveInsights,
    SearchAlerts,
    stream_insight_outbox,
)
from forecourt.streaming.graded_sql import GRADED_MESSAGES
from forecourt.streaming.ingest import FeedLoader
from forecourt.streaming.latest import InsightsStore, LatestAds, stream_first_seen_ads
from forecourt.streaming.latest_sql import STREAM_FIRST_SEEN_ADS, STREAM_LATEST_ADS
from forecourt.streaming.regrade import RegradeNotifier, stream_regrade_notifications
from forecourt.streaming.regrade_sql import STREAM_REGRADE_NOTIFICATIONS
from forecourt.streaming.running import DailyDuplicateAudit
from forecourt.streaming.users import exports_to_users_run
from forecourt.streaming.users_sql import EXPORTS_TO_USERS_RUN
from tests.helpers import (
    Stopped,
    arrow_table,
    as_json,
    assert_same_rows,
    index_by_id,
    frame,
    records,
    run_sql,
    isolated_session,
    table_rows,
)
from tests.made_up import START

DEFAULT_CAR_AD = {
    "make": "Avor",
    "model": "One",
    "mileage": 100000,
    "price": 10000.0,
    "year": 2010,
}


def publish_ad_update(spark, data_dir, message_id, day=0, **overrides):
    """Write one message to a new ad_updates file and return the table as a stream."""
    message = DEFAULT_CAR_AD | {
        "message_id": message_id,
        "queued_at": START + timedelta(day),
        **overrides,
    }
    input_dir = data_dir / "ad_updates.parquet"
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table("ad_updates", [message]), input_dir / f"{message_id}.parquet"
    )
    return stream_table(spark, str(data_dir), "ad_updates")


def build_baseline(spark, **overrides):
    return baseline(
        frame(spark, "raw_ads", [DEFAULT_CAR_AD | overrides]), MODEL, METRICS
    )


def test_outbox_payloads_deserialize_to_graded_messages(data):
    expected = run_sql(data.dir, f"FROM {GRADED_MESSAGES}")
    outbox = records(stream_insight_outbox(*data))
    assert len(outbox) == len(expected)
    assert {row["message_id"]: json.loads(row["payload"]) for row in outbox} == {
        row["message_id"]: as_json(row) for row in expected
    }


def test_invalid_lines_are_quarantined_with_reject_reason(awkward, tmp_path):
    loader = FeedLoader(
        awkward.spark, f"{tmp_path}/feed", origin=(LINE_ID, Field("file_name"))
    )
    loader.catch_up(stream_table(*awkward, "ad_feed"))
    assert_same_rows(loader.rejects(), run_sql(awkward.dir, FEED_REJECTS))

    store = InsightsStore(awkward.spark, f"{tmp_path}/exports")
    store.catch_up(stream_table(*awkward, "export_lines"))
    assert_same_rows(store.rejects(), run_sql(awkward.dir, EXPORT_REJECTS))


def test_messages_with_null_unique_id_are_quarantined_once(awkward, tmp_path):
    job = InsightOutbox(awkward.spark, str(tmp_path), build_baseline(awkward.spark))
    quarantined = (
        job.catch_up(stream_table(*awkward, "ad_updates")).without_id().collect()
    )
    messages = table_rows(awkward.dir, "ad_updates")
    expected_ids = {row["message_id"] for row in messages if row["unique_id"] is None}
    assert expected_ids and sorted(row.message_id for row in quarantined) == sorted(
        expected_ids
    )


def test_job_consumes_published_json_messages(awkward, tmp_path):
    updates_df = read_table(*awkward, "ad_updates")
    topic = MessageSink.folder(f"{tmp_path}/topic")
    topic.publish(to_messages(updates_df, "unique_id"))
    assert_same_rows(
        from_messages(topic.read(awkward.spark), updates_df.schema), updates_df
    )

    job = LatestAds(awkward.spark, f"{tmp_path}/store")
    job.catch_up(from_messages(topic.stream(awkward.spark), updates_df.schema))
    assert_same_rows(job.ads(), run_sql(awkward.dir, STREAM_LATEST_ADS))


def test_restart_preserves_stored_baseline(spark, tmp_path):
    store_path = str(tmp_path / "store")
    LiveInsights(spark, store_path, build_baseline(spark))
    job = LiveInsights(spark, store_path, build_baseline(spark, price=90000.0))
    job.catch_up(publish_ad_update(spark, tmp_path, 1, unique_id="a"))
    assert index_by_id(job.insights())["a"]["deal"] == "Bad"


def test_backlog_is_split_into_bounded_micro_batches(spark, tmp_path):
    session = isolated_session(spark, {"spark.sql.files.maxPartitionBytes": "1k"})
    publish_ad_update(session, tmp_path, 1, unique_id="a")
    stream = publish_ad_update(session, tmp_path, 2, unique_id="b")
    assert (
        LatestAds(session, str(tmp_path / "store")).catch_up(stream).store.last_batch()
        == 2
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    job = LatestAds(spark, str(tmp_path / "store"))
    query = job.start(
        publish_ad_update(spark, tmp_path, 1, unique_id="a"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        publish_ad_update(spark, tmp_path, 2, unique_id="a", price=9000.0)
        query.processAllAvailable()
    finally:
        query.stop()
    assert index_by_id(job.ads())["a"]["price"] == 9000.0


def test_handles_micro_batch_with_only_late_rows(spark, tmp_path):
    job = DailyDuplicateAudit(spark, str(tmp_path / "store"))
    job.catch_up(
        publish_ad_update(spark, tmp_path, 1, day=0, unique_id="a", crawled_at=START)
    )
    job.catch_up(
        publish_ad_update(spark, tmp_path, 2, day=3, unique_id="a", crawled_at=START)
    )
    assert list(map(tuple, job.counts().collect())) == [(START.date(), 1, 1, 1, 1)]


def test_alert_is_finalized_when_later_day_starts(spark, tmp_path):
    searches_df = frame(spark, "saved_searches", [{"search_id": 1, "user_id": 1}])
    job = SearchAlerts(
        spark, str(tmp_path / "store"), build_baseline(spark), searches_df
    )
    good_deal = {"mileage": 1000, "price": 1000.0}
    publish_ad_update(spark, tmp_path, 1, day=0, unique_id="a", **good_deal)
    job.catch_up(
        publish_ad_update(spark, tmp_path, 2, day=1, unique_id="b", **good_deal)
    )
    assert index_by_id(job.alerts()).keys() == {"a", "b"}
    assert index_by_id(job.alerts(final_only=True)).keys() == {"a"}


def test_late_message_updates_baseline_in_open_daily_window(spark, tmp_path):
    initial_ads_df = frame(spark, "raw_ads", [DEFAULT_CAR_AD | {"unique_id": "old"}])
    job = RegradeNotifier(spark, str(tmp_path / "store"), initial_ads_df)
    job.catch_up(
        publish_ad_update(spark, tmp_path, 1, day=4, unique_id="other", model="Two")
    )
    job.catch_up(
        publish_ad_update(spark, tmp_path, 2, day=0, unique_id="dear", price=20000.0)
    )

    assert index_by_id(job.notices())["old"] == {
        "notice_day": date(2024, 2, 5),
        "unique_id": "old",
        "old_deal": "Bad",
        "new_deal": "Average",
    }
    assert job.notices(final_only=True).isEmpty()
    assert dict(job.grades().collect()) == {
        "old": "Average",
        "other": "Bad",
        "dear": "Bad",
    }
    prices_df = job.baseline().select("model", "avg_price")
    assert dict(prices_df.collect()) == {"One": 15000.0, "Two": 10000.0}


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(stream_first_seen_ads, STREAM_FIRST_SEEN_ADS, id="first seen"),
        pytest.param(
            stream_regrade_notifications, STREAM_REGRADE_NOTIFICATIONS, id="regrade"
        ),
    ],
)
def test_unordered_backlog_is_committed_incrementally(
    awkward, tmp_path, stops, job, statement
):
    session = isolated_session(
        awkward.spark, {"spark.sql.files.maxPartitionBytes": "3k"}
    )
    stops.plan(tmp_path, batch=2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(session, awkward.dir, str(tmp_path))
    assert (tmp_path / "_commits" / "1").exists()
    assert_same_rows(
        job(session, awkward.dir, str(tmp_path)), run_sql(awkward.dir, statement)
    )
    assert (tmp_path / "_commits" / "3").exists()


def test_user_output_is_unaffected_by_export_batching_and_restarts(
    awkward, tmp_path, stops
):
    (tmp_path / "saved_searches.parquet").symlink_to(
        f"{awkward.dir}/saved_searches.parquet"
    )
    input_dir = tmp_path / "export_lines.parquet"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    lines = sorted(
        table_rows(awkward.dir, "export_lines"), key=lambda line: line["exported_on"]
    )
    for index, failing_stage in enumerate(["publisher", "outbox", "consumer"]):
        batch_lines = lines[index * 100 : index * 100 + 100]
        pq.write_table(
            arrow_table("export_lines", batch_lines), input_dir / f"{index}.parquet"
        )
        stops.plan(f"{output_dir}/{failing_stage}", batch=index + 1)
        with pytest.raises((Stopped, StreamingQueryException), match="_commits"):
            exports_to_users_run(awkward.spark, str(tmp_path), output_dir)
        result_df = exports_to_users_run(awkward.spark, str(tmp_path), output_dir)
    assert_same_rows(result_df, run_sql(awkward.dir, EXPORTS_TO_USERS_RUN))
