"""Streaming deduplication jobs that keep the latest or first version of each ad."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.cars import latest_messages
from forecourt.operators.dedup import keep_first, keep_latest
from forecourt.operators.standardize import (
    VALIDATION_FIELDS,
    filter_accepted,
    filter_rejected,
    drop_raw_input,
)
from forecourt.schemas import (
    AD_FIELDS,
    EXPORT_FIELDS,
    EXPORTED_ON,
    LINE_ID,
    MESSAGE_ID,
    Field,
    ad_fields,
)
from forecourt.scratch import cached, write_and_measure, scratch_path
from forecourt.sources.csv_records import parse_csv_records
from forecourt.sources.store import Batch, Table
from forecourt.sources.tables import stream_table
from forecourt.streaming.job import OrderedStreamJob, StreamJob


class LatestAds(StreamJob):
    """Upserts each ad's latest version. Late messages are accepted but never replace newer ones."""

    ADS = Table("ads", (MESSAGE_ID, *AD_FIELDS), latest_messages, "unique_id")
    TABLES = (ADS,)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.ADS.schema.names)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.write(self.ADS, latest_messages(batch_df))

    def ads(self) -> DataFrame:
        return self.store.read(self.ADS)


class InsightsStore(StreamJob):
    """Maintains the latest exported record for each ad from a stream of CSV lines."""

    RECORDS = Table(
        "records",
        (*EXPORT_FIELDS, EXPORTED_ON, LINE_ID),
        partial(keep_latest, keys=["unique_id"], version=["exported_on", "line_id"]),
        "unique_id",
    )
    REJECTS = Table(
        "rejects", (LINE_ID, EXPORTED_ON, *VALIDATION_FIELDS, Field("line"))
    )
    TABLES = (RECORDS, REJECTS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_raw_input(parse_csv_records(stream_df))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            batch.write(self.RECORDS, self.RECORDS.merge(filter_accepted(batch_df)))
            batch.write(self.REJECTS, filter_rejected(batch_df))

    def records(self) -> DataFrame:
        return self.store.read(self.RECORDS).drop("line_id")

    def rejects(self) -> DataFrame:
        return self.store.read(self.REJECTS)


class FirstSeenAds(OrderedStreamJob):
    """Emits each ad once, using its first message.

    The output table, bucketed by ID, also serves as the deduplication state. No state is kept on
    executor heaps, and there is no watermark expiry that would let an ad be emitted again.
    """

    ANNOUNCED = Table.of_new_keys(
        "announced",
        (
            *ad_fields("unique_id"),
            MESSAGE_ID,
            *ad_fields("date", "make", "model", "price"),
        ),
        "unique_id",
    )
    TABLES = (ANNOUNCED,)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset="unique_id").select(
            "queued_at", *self.ANNOUNCED.schema.names
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        first_messages = write_and_measure(
            keep_first(batch_df, ["unique_id"], [col("queued"), col("message_id")])
        )
        existing_df = self.store.lookup(self.ANNOUNCED, first_messages)
        batch.write(
            self.ANNOUNCED, first_messages.frame.join(existing_df, "unique_id", "anti")
        )

    def announcements(self) -> DataFrame:
        return self.store.read(self.ANNOUNCED)


def stream_latest_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ad updates into a table with the latest version of each ad."""
    job = LatestAds(spark, output_dir or scratch_path(spark, "latest-ads"))
    return job.catch_up(stream_table(spark, data_dir, "ad_updates")).ads()


def stream_insights_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the exported lines into a lookup store with the latest record for each ad."""
    job = InsightsStore(spark, output_dir or scratch_path(spark, "insights-store"))
    return job.catch_up(stream_table(spark, data_dir, "export_lines")).records()


def stream_first_seen_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ad updates and emit each ad the first time it is seen."""
    job = FirstSeenAds(spark, output_dir or scratch_path(spark, "first-seen"))
    return job.catch_up(
        stream_table(spark, data_dir, "ad_updates", bounded=False)
    ).announcements()
