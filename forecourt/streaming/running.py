"""Incrementally maintained streaming aggregates: the baseline and a daily duplicate audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from forecourt.cars import MESSAGE_VERSION, METRICS, MODEL, latest_messages
from forecourt.functions.values import utc_day
from forecourt.operators.upsert import select_upserts, compute_total_deltas
from forecourt.plans.updates import MODEL_TOTALS, means_from_totals
from forecourt.schemas import DATE, GRADING_COLUMNS, LONG, MESSAGE_ID, Field, ad_fields
from forecourt.scratch import materialize, write_and_measure, scratch_path
from forecourt.sources.store import Batch, Table
from forecourt.sources.tables import stream_table
from forecourt.streaming.job import StreamJob, read_prior_rows_in_range

COUNTED_ADS = Table(
    "ads",
    (*ad_fields(*GRADING_COLUMNS, "date"), MESSAGE_ID),
    latest_messages,
    "unique_id",
)

_CRAWL_DAY = Field("crawl_day", DATE)
_AUDIT_COUNTS = ("sum_ids", "messages", "distinct_ids", "late_rows")
_MICROSECONDS_PER_HOUR = 3_600_000_000


class RunningBaseline(StreamJob):
    """Maintain the baseline over the latest version of each streamed ad.

    Each new version is added to its group's totals and the previous version is retracted, which
    a built-in streaming aggregation cannot do.
    """

    TABLES = (COUNTED_ADS, MODEL_TOTALS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*COUNTED_ADS.schema.names)

    def process(self, df: DataFrame, batch: Batch) -> None:
        candidates = write_and_measure(latest_messages(df))
        existing_df = self.store.lookup(COUNTED_ADS, candidates)
        upserts_df = materialize(
            select_upserts(existing_df, candidates.frame, "unique_id", MESSAGE_VERSION)
        )
        batch.write(COUNTED_ADS, upserts_df)
        batch.write(MODEL_TOTALS, compute_total_deltas(upserts_df, MODEL, METRICS))

    def baseline(self) -> DataFrame:
        return means_from_totals(self.store.read(MODEL_TOTALS))


def _counter_entry(counter: str, distinct_col: str | None = None) -> Column:
    dedup_key = col(distinct_col) if distinct_col else lit(None)
    return struct(lit(counter).alias("counter"), dedup_key.cast("string").alias("id"))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("crawl_day").agg(
        *(F.sum(name).alias(name) for name in _AUDIT_COUNTS)
    )


class DailyDuplicateAudit(StreamJob):
    """Maintain exact counts of rows, distinct messages, distinct ads and late rows per crawl day.

    A row queued more than `late_hours` after it was crawled counts as late and is excluded from
    the other counts. Each micro-batch reads previously seen IDs only for its own date range.
    """

    COUNTS = Table(
        "counts",
        (_CRAWL_DAY, *(Field(name, LONG) for name in _AUDIT_COUNTS)),
        _sum_counts,
    )
    SEEN = Table(
        "seen",
        (_CRAWL_DAY, Field("counter"), Field("id")),
        lambda df: df.sort("crawl_day", "id"),
    )
    TABLES = (COUNTS, SEEN)

    def __init__(self, spark: SparkSession, path: str, late_hours: int = 48):
        super().__init__(spark, path)
        self._late_after = late_hours * _MICROSECONDS_PER_HOUR

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Explode each message into one row per applicable `counter`, with `id` as dedup key."""
        is_late = (
            unix_micros("queued_at") - unix_micros("crawled_at") > self._late_after
        )
        on_time_counters = array(
            _counter_entry("sum_ids"),
            _counter_entry("messages", "message_id"),
            _counter_entry("distinct_ids", "unique_id"),
        )
        counters = (
            when(is_late, array(_counter_entry("late_rows")))
            .when(isnull("unique_id"), array(_counter_entry("without_id")))
            .otherwise(on_time_counters)
        )
        crawl_day = utc_day(coalesce("crawled_at", "queued_at"))
        return stream.select(crawl_day.alias("crawl_day"), inline(counters))

    def process(self, df: DataFrame, batch: Batch) -> None:
        keys = self.SEEN.schema.names
        seen_df = read_prior_rows_in_range(
            batch, self.SEEN, df.dropna(subset="id"), "crawl_day"
        )
        unseen_df = materialize(df.groupBy(*keys).count().join(seen_df, keys, "anti"))
        increment = when(isnull("id"), col("count")).otherwise(1)
        counts = {
            name: when(col("counter") == name, increment).otherwise(0)
            for name in _AUDIT_COUNTS
        }
        batch.write(self.COUNTS, _sum_counts(unseen_df.withColumns(counts)))
        batch.write(self.SEEN, unseen_df.dropna(subset="id"))

    def counts(self) -> DataFrame:
        return self.store.read(self.COUNTS)


def stream_running_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ad updates into a running baseline per make and model."""
    job = RunningBaseline(spark, output_dir or scratch_path(spark, "running-baseline"))
    return job.catch_up(stream_table(spark, data_dir, "ad_updates")).baseline()


def stream_daily_duplicate_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ad updates into daily counts of duplicates and late messages."""
    job = DailyDuplicateAudit(spark, output_dir or scratch_path(spark, "daily-audit"))
    return job.catch_up(stream_table(spark, data_dir, "ad_updates")).counts()
