"""Exactly-once ingestion of JSON lines into the raw table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from forecourt.operators.standardize import (
    VALIDATION_FIELDS,
    filter_accepted,
    filter_rejected,
    drop_raw_input,
)
from forecourt.schemas import AD_FIELDS, LINE_ID, Field
from forecourt.scratch import cached, scratch_path
from forecourt.sources.json_records import parse_records
from forecourt.sources.lines import stream_lines
from forecourt.sources.store import Batch, Table
from forecourt.sources.tables import stream_table
from forecourt.streaming.job import StreamJob

log = logging.getLogger(__name__)

_FILE_NAME = Field("file_name")


class TooManyRejectsError(RuntimeError):
    """Raised when a file exceeds the limit on rejected lines. Its batch is not committed."""


class FeedLoader(StreamJob):
    """Appends valid lines, cleaned and typed, to `raw`, and invalid ones with a reason to `rejects`.

    Both tables also keep the stream's `origin` columns. If `max_rejects` is set, the load fails
    when any one file has more rejected lines than that. A file is never split across batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        origin: Sequence[Field] = (_FILE_NAME,),
        max_rejects: int | None = None,
    ):
        self._raw = Table("raw", (*origin, *AD_FIELDS))
        self._rejects = Table("rejects", (*origin, *VALIDATION_FIELDS, Field("line")))
        self._max_rejects = max_rejects
        super().__init__(spark, path, tables=[self._raw, self._rejects])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_raw_input(parse_records(stream_df))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            accepted_count = batch.write_measured(
                self._raw, filter_accepted(batch_df)
            ).rows
            rejected = batch.write_measured(self._rejects, filter_rejected(batch_df))
        log.info(
            "batch %d: %d lines accepted, %d rejected",
            batch.number,
            accepted_count,
            rejected.rows,
        )
        if self._max_rejects is not None and rejected.rows > self._max_rejects:
            file_name, reject_count = (
                rejected.frame.groupBy("file_name")
                .count()
                .orderBy(desc("count"))
                .first()
            )
            if reject_count > self._max_rejects:
                raise TooManyRejectsError(
                    f"{file_name}: {reject_count} bad lines, {self._max_rejects} allowed"
                )

    def raw(self) -> DataFrame:
        return self.store.read(self._raw)

    def rejects(self) -> DataFrame:
        return self.store.read(self._rejects)

    def result(self) -> DataFrame:
        """Count `lines` by `outcome`, which is either 'loaded' or a rejection reason."""
        loaded_df = self.raw().select(lit("loaded").alias("outcome"))
        outcomes_df = loaded_df.union(self.rejects().select("reason"))
        return outcomes_df.groupBy("outcome").agg(count("*").alias("lines"))


def load_feed(
    spark: SparkSession, feed_dir: str, output_dir: str, max_rejects: int | None = None
) -> FeedLoader:
    """Incrementally load new JSON files, gzipped or uncompressed, from `feed_dir`."""
    loader = FeedLoader(spark, output_dir, max_rejects=max_rejects)
    return loader.catch_up(stream_lines(spark, feed_dir))


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed's lines into the raw table, keeping each row's line ID and source file."""
    path = output_dir or scratch_path(spark, "ingest")
    loader = FeedLoader(spark, path, origin=(LINE_ID, _FILE_NAME))
    return loader.catch_up(stream_table(spark, data_dir, "ad_feed")).raw()
