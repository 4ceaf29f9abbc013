"""Tests for outputs to downstream services: messages, ranked lists and request bodies."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.cars_sql import INSIGHTS
from forecourt.plans.delivery import (
    RequestOutbox,
    mail_digests,
    post_request_bodies,
    publish_insight_messages,
    top_deals_per_model,
)
from forecourt.plans.delivery_sql import GRADED_NEW_ADS
from forecourt.sources.messages import MessageSink
from tests.helpers import as_json, assert_same_rows, run_sql


def test_publishes_one_single_line_message_per_graded_ad(data):
    expected = {
        row["unique_id"]: as_json(row) for row in run_sql(data.dir, f"FROM {INSIGHTS}")
    }
    messages = publish_insight_messages(*data).collect()
    assert len(messages) == len(expected)
    assert {key: json.loads(value) for key, value in messages} == expected
    assert not any("\n" in value or "\\u00f1" in value.lower() for _, value in messages)


def test_republishing_appends_to_sink_and_returns_each_ad_once(awkward, tmp_path):
    sink = MessageSink.folder(str(tmp_path))
    first_df, second_df = (publish_insight_messages(*awkward, sink) for _ in range(2))
    assert_same_rows(second_df, first_df)
    assert (
        sink.read(awkward.spark).count()
        == 2 * first_df.select("message_key").distinct().count()
    )


def test_sink_is_resolved_from_uri():
    assert MessageSink.at("hdfs://host/messages") == MessageSink.folder(
        "hdfs://host/messages"
    )
    assert MessageSink.at("kafka://a:1,b:1/deals") == MessageSink.kafka(
        "a:1,b:1", "deals"
    )


@pytest.mark.parametrize("job", [top_deals_per_model, mail_digests])
def test_top_offers_are_stored_as_one_ranked_list_per_key(awkward, tmp_path, job):
    job(*awkward, str(tmp_path), offers=3)
    rows = awkward.spark.read.parquet(str(tmp_path)).collect()
    assert len({row[:-1] for row in rows}) == len(rows)
    ranks = {tuple(offer.place for offer in row.offers) for row in rows}
    assert {(1, 2, 3)} <= ranks <= {(1,), (1, 2), (1, 2, 3)}


def test_every_new_ad_is_in_exactly_one_request_body(data, tmp_path):
    new_ads = run_sql(data.dir, f"FROM {GRADED_NEW_ADS}")
    result_df = post_request_bodies(*data, str(tmp_path)).drop("request_id")
    expected = [
        {name: ad[name] for name in ("unique_id", "price", "deal")} for ad in new_ads
    ]
    assert_same_rows(result_df, expected)

    bodies = RequestOutbox(data.spark, str(tmp_path)).bodies().collect()
    batched_records = [record for row in bodies for record in json.loads(row.body)]
    assert_same_rows(batched_records, list(map(as_json, new_ads)))
    assert len(bodies) <= 1 + len(batched_records) / 100


def test_request_bodies_are_size_limited_nearly_full_and_deduplicated(spark, tmp_path):
    outbox = RequestOutbox(spark, str(tmp_path), records_per_body=10)
    for num_ads in (900, 1000):
        outbox.add(spark.range(num_ads).select(F.hex("id").alias("unique_id")))

    bodies = {row.request_id: json.loads(row.body) for row in outbox.bodies().collect()}
    id_counts = Counter(
        record["unique_id"] for body in bodies.values() for record in body
    )
    assert len(id_counts) == id_counts.total() == 1000
    assert all(1 <= len(body) <= 10 for body in bodies.values()) and len(bodies) <= 106
