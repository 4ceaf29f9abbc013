"""Tests that batch boundaries, failures and restarts do not affect a stream's final output."""

from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.streaming import (
    graded,
    graded_sql,
    ingest,
    ingest_sql,
    latest,
    latest_sql,
    regrade,
    regrade_sql,
    running,
    running_sql,
)
from tests import made_up
from tests.helpers import arrow_table, assert_same_rows, records, run_sql

STREAMS = {
    regrade.stream_regrade_notifications: (
        "ad_updates",
        regrade_sql.STREAM_REGRADE_NOTIFICATIONS,
    ),
    graded.stream_search_alerts: ("ad_updates", graded_sql.STREAM_SEARCH_ALERTS),
    graded.stream_insight_outbox: ("ad_updates", graded_sql.OUTBOX_GRADES),
    graded.stream_live_insights: ("ad_updates", graded_sql.STREAM_LIVE_INSIGHTS),
    running.stream_running_baseline: (
        "ad_updates",
        running_sql.STREAM_RUNNING_BASELINE,
    ),
    running.stream_daily_duplicate_audit: (
        "ad_updates",
        running_sql.STREAM_DAILY_DUPLICATE_AUDIT,
    ),
    ingest.stream_feed_ingest: ("ad_feed", ingest_sql.STREAM_FEED_INGEST),
    latest.stream_insights_store: ("export_lines", latest_sql.STREAM_INSIGHTS_STORE),
    latest.stream_first_seen_ads: ("ad_updates", latest_sql.STREAM_FIRST_SEEN_ADS),
    latest.stream_latest_ads: ("ad_updates", latest_sql.STREAM_LATEST_ADS),
}
ORDER_DEPENDENT_STREAMS = (
    latest.stream_first_seen_ads,
    regrade.stream_regrade_notifications,
)


@pytest.fixture(scope="module")
def results(run_ahead, spark, stops, tmp_path_factory):
    def run_with_failures(job):
        """Run three batches, injecting failures before the second commit and after the third."""
        source_table, _ = STREAMS[job]
        input_dir = tmp_path_factory.mktemp("tables")
        store_dir = str(tmp_path_factory.mktemp("store"))
        tables = made_up.generate_edge_case_tables(seed=1)
        rows = tables.pop(source_table)
        if job in ORDER_DEPENDENT_STREAMS:
            rows.sort(key=itemgetter("queued_at", "message_id"))
        for name, static_rows in tables.items():
            pq.write_table(
                arrow_table(name, static_rows), input_dir / f"{name}.parquet"
            )
        source_dir = input_dir / f"{source_table}.parquet"
        source_dir.mkdir()

        for batch_id in (1, 2, 3):
            batch_rows = rows[
                (batch_id - 1) * len(rows) // 3 : batch_id * len(rows) // 3
            ]
            pq.write_table(
                arrow_table(source_table, batch_rows),
                source_dir / f"{batch_id}.parquet",
            )
            if batch_id > 1:
                stops.plan(store_dir, batch_id, after_commit=batch_id == 3)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    job(spark, str(input_dir), store_dir)
            result_df = job(spark, str(input_dir), store_dir)
        return records(result_df.drop("payload"))

    return run_ahead(run_with_failures)


@pytest.mark.parametrize("job", STREAMS)
def test_restarted_stream_matches_batch_query(request, results, awkward, job):
    _, reference_sql = STREAMS[job]
    assert_same_rows(
        results[request.node.name].result(), run_sql(awkward.dir, reference_sql)
    )
