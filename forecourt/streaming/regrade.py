"""Incremental regrading of ads as streamed updates change the baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, max_by, min_by

from forecourt.cars import (
    DEAL_SCORECARD,
    MESSAGE_VERSION,
    METRICS,
    MODEL,
    get_latest_ads,
)
from forecourt.functions.values import utc_day
from forecourt.operators.baseline import group_totals, merge_totals
from forecourt.operators.dedup import keep_latest
from forecourt.operators.scoring import grade
from forecourt.operators.timeline import (
    MovingBaseline,
    daily_total_deltas,
    open_ended_spans,
    unbounded_spans,
    version_spans,
)
from forecourt.plans.updates import MODEL_TOTALS, as_initial_ads, means_from_totals
from forecourt.schemas import DATE, Field
from forecourt.scratch import materialize, write_and_measure, scratch_path
from forecourt.sources.store import WRITTEN_IN, Batch, Table
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.job import OrderedStreamJob
from forecourt.streaming.running import COUNTED_ADS


def _net_changes(notices: DataFrame) -> DataFrame:
    """Compute the net grade change per ad and day across batches, dropping reverted changes."""
    return (
        notices.groupBy("notice_day", "unique_id")
        .agg(
            min_by("old_deal", WRITTEN_IN.name).alias("old_deal"),
            max_by("new_deal", WRITTEN_IN.name).alias("new_deal"),
            F.max(WRITTEN_IN.name).alias(WRITTEN_IN.name),
        )
        .filter(~col("new_deal").eqNullSafe(col("old_deal")))
    )


class RegradeNotifier(OrderedStreamJob):
    """Upserts messages into the stored ads and records the grade changes for each UTC day.

    A batch may span multiple days, and a day multiple batches. A late-arriving message for a
    closed day is assigned to the open (latest) day, so notices for past days never change.
    """

    GRADES = Table.upserted("grades", (Field("unique_id"), Field("deal")), "unique_id")
    NOTICES = Table(
        "notices",
        (
            Field("notice_day", DATE),
            *map(Field, ("unique_id", "old_deal", "new_deal")),
            WRITTEN_IN,
        ),
        _net_changes,
        "unique_id",
    )
    DAYS = Table("days", (Field("day", DATE),), lambda df: df.distinct())
    TABLES = (COUNTED_ADS, MODEL_TOTALS, GRADES, NOTICES, DAYS)

    def __init__(self, spark: SparkSession, path: str, initial_ads_df: DataFrame):
        super().__init__(spark, path)
        if not self.store.holds(0):
            with self.store.batch(0) as batch:
                ads_df = batch.write(COUNTED_ADS, as_initial_ads(initial_ads_df))
                totals = batch.write_measured(
                    MODEL_TOTALS, group_totals(ads_df, MODEL, METRICS)
                )
                means = totals.reduced_to(means_from_totals(totals.frame))
                batch.write(self.GRADES, grade(ads_df, DEAL_SCORECARD, means))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        day = utc_day(col("queued_at")).alias("day")
        return stream_df.dropna(subset="unique_id").select(
            *COUNTED_ADS.schema.names, day, "queued_at"
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        messages_df = batch_df.drop("queued").withColumn(
            "day", greatest("day", self._open_day())
        )
        daily_latest = write_and_measure(
            keep_latest(messages_df, ["unique_id", "day"], MESSAGE_VERSION)
        )
        stored_df = self.store.lookup(COUNTED_ADS, daily_latest)
        spans_df = materialize(
            version_spans(stored_df, daily_latest.frame, "unique_id", MESSAGE_VERSION)
        )

        deltas_df = daily_total_deltas(spans_df, DEAL_SCORECARD)
        baseline = MovingBaseline(
            self.store.scan(MODEL_TOTALS), deltas_df, DEAL_SCORECARD
        )
        candidate_spans_df = materialize(
            unbounded_spans(self._bystanders(baseline, spans_df))
        )
        changes_df = baseline.grade_changes(
            spans_df.unionByName(candidate_spans_df), "unique_id"
        )

        column_renames = {"day": "notice_day", "old": "old_deal", "new": "new_deal"}
        notices_df = batch.write(
            self.NOTICES, changes_df.withColumnsRenamed(column_renames)
        )
        latest_notices_df = keep_latest(notices_df, ["unique_id"], ["notice_day"])
        batch.write(
            self.GRADES, latest_notices_df.withColumnRenamed("new_deal", "deal")
        )
        batch.write(COUNTED_ADS, open_ended_spans(spans_df))
        batch.write(MODEL_TOTALS, merge_totals(deltas_df, MODEL, METRICS))
        batch.write(self.DAYS, daily_latest.frame.select("day").distinct())

    def notices(self, final_only: bool = False) -> DataFrame:
        """Return the stored notices. With `final_only`, include only closed days."""
        notices_df = self.store.read(self.NOTICES).drop(WRITTEN_IN.name)
        return (
            notices_df.filter(col("notice_day") < self._open_day())
            if final_only
            else notices_df
        )

    def grades(self) -> DataFrame:
        return self.store.read(self.GRADES).drop(WRITTEN_IN.name)

    def baseline(self) -> DataFrame:
        return means_from_totals(self.store.read(MODEL_TOTALS))

    def _open_day(self) -> Column:
        return self.store.scan(self.DAYS).agg(F.max("day")).scalar()

    def _bystanders(self, baseline: MovingBaseline, updated_df: DataFrame) -> DataFrame:
        """Return ads that were not updated but whose grade may change with the baseline means."""
        return baseline.wavering(self.store.read(COUNTED_ADS)).join(
            updated_df, "unique_id", "anti"
        )


def stream_regrade_notifications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize grades from the raw ads, stream ad updates, and return the daily grade changes."""
    path = output_dir or scratch_path(spark, "regrade")
    job = RegradeNotifier(
        spark, path, get_latest_ads(read_table(spark, data_dir, "raw_ads"))
    )
    return job.catch_up(
        stream_table(spark, data_dir, "ad_updates", bounded=False)
    ).notices()
