"""Streaming jobs that grade incoming ads against a static baseline and publish the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from forecourt.cars import (
    DEAL_SCORECARD,
    MODEL,
    SEARCH_FILTERS,
    is_recommendable,
    latest_messages,
    deal_score,
)
from forecourt.functions.json_text import to_json_record
from forecourt.functions.values import utc_day
from forecourt.operators.dedup import keep_any, keep_first
from forecourt.operators.matching import find_best_match
from forecourt.operators.scoring import grade
from forecourt.plans.baselines import model_baseline
from forecourt.schemas import (
    DATE,
    DOUBLE,
    GRADING_COLUMNS,
    INSIGHT_COLUMNS,
    INSIGHT_FIELDS,
    LONG,
    MESSAGE_ID,
    QUEUED_AT,
    RECORD_NAMES,
    SHORT_COLUMNS,
    Field,
    ad_fields,
)
from forecourt.scratch import materialize, write_and_measure, scratch_path
from forecourt.session import shuffle_partitions
from forecourt.sources.store import Batch, Table
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.job import StreamJob, read_prior_rows_in_range


class GradingJob(StreamJob):
    """Base job that stores its baseline before the first micro-batch and reuses it on restart."""

    BASELINE = Table(
        "baseline",
        (
            *ad_fields(*MODEL),
            *(Field(name, DOUBLE) for name in DEAL_SCORECARD.mean_columns),
        ),
    )

    def __init__(self, spark: SparkSession, path: str, baseline_df: DataFrame):
        super().__init__(spark, path)
        if self.store.holds(0):
            self._baseline = write_and_measure(self.store.read(self.BASELINE))
        else:
            with self.store.batch(0) as batch:
                self._baseline = batch.write_measured(self.BASELINE, baseline_df)

    def graded(self, ads_df: DataFrame) -> DataFrame:
        return grade(ads_df, DEAL_SCORECARD, self._baseline)


class LiveInsights(GradingJob):
    """Maintains the latest streamed version of each ad, with its grade."""

    INSIGHTS = Table(
        "insights", (*INSIGHT_FIELDS, MESSAGE_ID), latest_messages, "unique_id"
    )
    TABLES = (GradingJob.BASELINE, INSIGHTS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("message_id", *SHORT_COLUMNS)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.write(self.INSIGHTS, latest_messages(self.graded(batch_df)))

    def insights(self) -> DataFrame:
        return self.store.read(self.INSIGHTS).drop("message_id")


class InsightOutbox(GradingJob):
    """Writes each message exactly once as graded JSON. Messages without an ad ID are quarantined.

    A redelivered message keeps its original `queued_at`, so each micro-batch is deduplicated only
    against the IDs seen in its own time range. There is no watermark, so duplicates are dropped
    however late they arrive.
    """

    OUTBOX = Table(
        "outbox", (MESSAGE_ID, Field("unique_id"), Field("deal"), Field("payload"))
    )
    WITHOUT_ID = Table(
        "without_id", (MESSAGE_ID, QUEUED_AT, *ad_fields(*SHORT_COLUMNS))
    )
    SEEN = Table(
        "seen", (MESSAGE_ID, QUEUED_AT), lambda df: df.sort("queued_at", "message_id")
    )
    TABLES = (GradingJob.BASELINE, OUTBOX, WITHOUT_ID, SEEN)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("message_id", "queued_at", *SHORT_COLUMNS)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        seen_df = read_prior_rows_in_range(batch, self.SEEN, batch_df, "queued_at")
        new_df = materialize(
            keep_any(batch_df, "message_id").join(seen_df, "message_id", "anti")
        )
        graded_df = self.graded(new_df.dropna(subset="unique_id"))
        payload = to_json_record(INSIGHT_COLUMNS, RECORD_NAMES)
        batch.write(self.OUTBOX, graded_df.withColumn("payload", payload))
        batch.write(self.WITHOUT_ID, new_df.filter(isnull("unique_id")))
        batch.write(self.SEEN, new_df)

    def messages(self) -> DataFrame:
        return self.store.read(self.OUTBOX)

    def without_id(self) -> DataFrame:
        return self.store.read(self.WITHOUT_ID)


def _best_daily_alerts(alerts: DataFrame) -> DataFrame:
    order_by = [deal_score().desc(), col("price"), col("message_id")]
    return keep_first(alerts, ["search_id", "alert_day"], order_by)


class SearchAlerts(GradingJob):
    """Keeps one alert per saved search and UTC day: the best recommendable deal queued that day.

    A better match replaces the day's alert, so alerts should only be sent after the day ends.
    """

    ALERTS = Table(
        "alerts",
        (
            Field("search_id", LONG),
            Field("alert_day", DATE),
            Field("user_id", LONG),
            Field("unique_id"),
            Field("deal"),
            Field("price", DOUBLE),
            MESSAGE_ID,
        ),
        _best_daily_alerts,
        "search_id",
    )
    TABLES = (GradingJob.BASELINE, ALERTS)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        baseline_df: DataFrame,
        searches_df: DataFrame,
    ):
        super().__init__(spark, path, baseline_df)
        # Searches are small on disk but fan out by day, so their input splits give too few tasks.
        self._searches = searches_df.repartition(shuffle_partitions(spark), "search_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        alert_day = utc_day(col("queued_at")).alias("alert_day")
        offers_df = stream_df.filter(isnotnull("unique_id") & (col("price") > 0))
        return offers_df.select("message_id", alert_day, "region", *GRADING_COLUMNS)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        offers_df = (
            self.graded(batch_df).filter(is_recommendable()).drop("mileage", "year")
        )
        alerts_df = find_best_match(
            self._searches,
            offers_df,
            SEARCH_FILTERS,
            ["alert_day"],
            deal_score(),
            tie_break="message_id",
        )
        batch.write(self.ALERTS, alerts_df)

    def alerts(self, final_only: bool = False) -> DataFrame:
        """Return the stored alerts. With `final_only`, exclude the latest alert day."""
        alerts_df = self.store.read(self.ALERTS).drop("message_id")
        if not final_only:
            return alerts_df
        latest_day = self.store.scan(self.ALERTS).agg(F.max("alert_day")).scalar()
        return alerts_df.filter(col("alert_day") < latest_day)


def stream_live_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ad updates into an insights table, graded against the raw ads' baseline."""
    path = output_dir or scratch_path(spark, "live-insights")
    job = LiveInsights(spark, path, model_baseline(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "ad_updates")).insights()


def stream_insight_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ad updates into an outbox with one graded JSON record per distinct message."""
    path = output_dir or scratch_path(spark, "outbox")
    job = InsightOutbox(spark, path, model_baseline(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "ad_updates")).messages()


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ad updates into an outbox with each day's best match for every saved search."""
    path = output_dir or scratch_path(spark, "alerts")
    searches_df = read_table(spark, data_dir, "saved_searches")
    job = SearchAlerts(spark, path, model_baseline(spark, data_dir), searches_df)
    return job.catch_up(stream_table(spark, data_dir, "ad_updates")).alerts()
