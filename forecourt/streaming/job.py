"""Base classes for streaming jobs that commit their micro-batches to a store."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.schemas import DATE, LONG, Field
from forecourt.scratch import materialize, write_and_measure, scratch_scope
from forecourt.session import micro_batch_bytes, shuffle_partitions
from forecourt.sources.store import Batch, Store, Table


class StreamJob(ABC):
    """Applies each micro-batch to the store at `path` exactly once.

    The checkpoint is kept inside the store. On restart, Spark replays the last micro-batch with
    the same batch ID; it is skipped if already committed and reprocessed otherwise.
    """

    TABLES: Sequence[Table]

    def __init__(
        self, spark: SparkSession, path: str, tables: Sequence[Table] | None = None
    ):
        self.store = Store(spark, path, tables or self.TABLES)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, selecting only what `process` needs."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch's changes to the tables."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        if self.store.holds(batch_number):
            # A stateful query only commits its state when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.batch(batch_number) as batch:
            self.process(batch_df, batch)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '1 minute') or with `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store.path}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all available unprocessed data, blocking until finished."""
        self.start(stream_df).awaitTermination()
        return self


class OrderedStreamJob(StreamJob):
    """Base class for jobs that must process messages in `queued_at` order.

    Backlog files are unordered, so one micro-batch must include them all. It is split into
    `queued_at` ranges, each about the size of a bounded micro-batch and committed separately along
    with its upper bound. A replay resumes from that bound, so an interruption loses at most one
    range of work.

    `prepare` must keep `queued_at`; `process` gets it as `queued` (epoch microseconds, 0 if null).
    """

    PROGRESS = Table(
        "progress",
        (Field("micro_batch", LONG), Field("until", LONG)),
        lambda df: df.distinct(),
    )
    _ALL = 2**63 - 1

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, [*self.TABLES, self.PROGRESS])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spark, queued = self.store.spark, col("queued")
        progress_df = self.store.scan(self.PROGRESS).filter(
            col("micro_batch") == batch_id
        )
        (high_water_mark,) = progress_df.agg(
            coalesce(F.max("until"), lit(-self._ALL))
        ).first()
        queued_micros = coalesce(unix_micros("queued_at"), lit(0))
        batch_df = batch_df.withColumn("queued", queued_micros).drop("queued_at")
        with scratch_scope(spark):
            backlog_df, upper_bounds = self._spans(
                batch_df.filter(queued > high_water_mark)
            )
            for lower, upper in zip([high_water_mark, *upper_bounds], upper_bounds):
                with self.store.batch() as batch:
                    self.process(
                        backlog_df.filter((queued > lower) & (queued <= upper)), batch
                    )
                    progress_sql = (
                        f"SELECT {batch_id}L AS micro_batch, {upper}L AS until"
                    )
                    batch.write(self.PROGRESS, spark.sql(progress_sql))

    def _spans(self, df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Split `df` into time ranges and return the materialized rows and the upper bounds.

        The rows are range-partitioned so that each range reads only its own files.
        """
        spark = self.store.spark
        backlog = write_and_measure(df)
        num_ranges = min(
            backlog.rows, math.ceil(backlog.bytes / micro_batch_bytes(spark))
        )
        if num_ranges < 2:
            return backlog.frame, [self._ALL] * num_ranges
        percentiles = [i / num_ranges for i in range(1, num_ranges)]
        (upper_bounds,) = backlog.frame.agg(
            percentile_approx("queued", percentiles)
        ).first()
        num_partitions = num_ranges * shuffle_partitions(spark)
        partitioned_df = backlog.frame.repartitionByRange(
            num_partitions, "queued", xxhash64(*df.columns)
        )
        return materialize(partitioned_df, "backlog"), [
            *sorted(set(upper_bounds)),
            self._ALL,
        ]


def read_prior_rows_in_range(
    batch: Batch, table: Table, df: DataFrame, time_col: str
) -> DataFrame:
    """Read the rows that earlier micro-batches wrote to `table` within the time range of `df`.

    The bounds are collected first because Parquet predicate pushdown requires literals.
    """
    stored_df = batch.store.scan(table)
    if batch.is_first:
        return stored_df
    is_date = df.schema[time_col].dataType == DATE
    epoch_value = unix_date(time_col) if is_date else unix_micros(time_col)
    from_epoch = date_from_unix_date if is_date else timestamp_micros
    lower, upper = df.agg(F.min(epoch_value), F.max(epoch_value)).first()
    return stored_df.filter(
        col(time_col).between(from_epoch(lit(lower)), from_epoch(lit(upper)))
    )
