"""Incrementally upsert batches of ad updates into the ads, baseline and insights tables.

An incoming version replaces the stored one unless it has an earlier date, or the same date and a
lower message id (initial ads have none). This tolerates out-of-order and duplicate messages. Each
delivery is committed atomically as one store batch, and only the changes are written.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, isnull, lit, try_divide, when

from forecourt.cars import (
    DEAL_SCORECARD,
    MESSAGE_VERSION,
    METRICS,
    MODEL,
    get_latest_ads,
    latest_messages,
)
from forecourt.operators.baseline import (
    baseline,
    group_totals,
    mean_expressions,
    merge_totals,
    total_fields,
)
from forecourt.operators.scoring import grade
from forecourt.operators.upsert import select_upserts, old, compute_total_deltas
from forecourt.schemas import (
    AD_COLUMNS,
    AD_FIELDS,
    GRADING_COLUMNS,
    INSIGHT_COLUMNS,
    INSIGHT_FIELDS,
    MESSAGE_ID,
    SHORT_COLUMNS,
    Field,
    ad_fields,
)
from forecourt.scratch import materialize, write_and_measure, scratch_path
from forecourt.sources.store import WRITTEN_IN, Batch, Store, Table
from forecourt.sources.tables import read_table

# Floating-point tolerance, so that a price drop exactly at the threshold is included.
_SHARE_TOLERANCE = 1e-12

MODEL_TOTALS = Table(
    "baseline",
    (*ad_fields(*MODEL), *total_fields(METRICS)),
    merge=partial(merge_totals, keys=MODEL, metrics=METRICS),
)


def means_from_totals(model_totals: DataFrame) -> DataFrame:
    """Return the ad count and the three metric means for each make and model that still has ads."""
    return model_totals.filter(col("ads") > 0).select(
        *MODEL, "ads", *mean_expressions(METRICS)
    )


def as_initial_ads(ads: DataFrame) -> DataFrame:
    """Add a null `message_id`, so any message with the same date supersedes the initial ad."""
    return ads.withColumn("message_id", lit(None).cast("long"))


class AdUpsertJob(ABC):
    """Base class for jobs that incrementally maintain the `ADS` table and its derived tables."""

    ADS: Table
    TABLES: Sequence[Table]
    REPLACED_COLUMNS: Sequence[str] = ("unique_id",)

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path, self.TABLES)

    def start_from(self, ads: DataFrame) -> None:
        """Seed the store with the initial ads (one row per id), unless it is already seeded."""
        if not self.store.holds(0):
            with self.store.batch(0) as batch:
                self._seed(batch, as_initial_ads(ads))

    def merge(self, messages: DataFrame) -> None:
        """Upsert one batch of messages. Replaying a batch just rewrites the same versions."""
        with self.store.batch() as batch:
            self._apply(batch, messages)

    def _updates(self, messages: DataFrame) -> DataFrame:
        columns = [name for name in self.ADS.schema.names if name in AD_COLUMNS]
        candidates = write_and_measure(
            latest_messages(messages).select(*columns, "message_id")
        )
        stored_ads = self.store.lookup(self.ADS, candidates)
        stored_ads = stored_ads.select(*MESSAGE_VERSION, *self.REPLACED_COLUMNS)
        return select_upserts(
            stored_ads, candidates.frame, "unique_id", MESSAGE_VERSION
        )

    @abstractmethod
    def _seed(self, batch: Batch, ads: DataFrame) -> None: ...

    @abstractmethod
    def _apply(self, batch: Batch, messages: DataFrame) -> None: ...


class AdTable(AdUpsertJob):
    """Maintains the deduplicated ads. Messages with a null `unique_id` go to a separate table."""

    ADS = Table.upserted("ads", (*AD_FIELDS, MESSAGE_ID, Field("action")), "unique_id")
    WITHOUT_ID = Table("without_id", (MESSAGE_ID, *AD_FIELDS), lambda df: df.distinct())
    TABLES = (ADS, WITHOUT_ID)

    def ads(self) -> DataFrame:
        """Return all ads with their `action` in the last batch: 'inserted', 'updated' or 'kept'."""
        in_last_batch = col(WRITTEN_IN.name) == self.store.last_batch()
        action = when(in_last_batch, col("action")).otherwise("kept")
        return self.store.read(self.ADS).select(*AD_COLUMNS, action.alias("action"))

    def without_id(self) -> DataFrame:
        return self.store.read(self.WITHOUT_ID)

    def _seed(self, batch: Batch, ads: DataFrame) -> None:
        batch.write(self.ADS, ads.withColumn("action", lit("kept")))

    def _apply(self, batch: Batch, messages: DataFrame) -> None:
        batch.write(self.ADS, self._updates(messages))
        without_id = messages.filter(isnull("unique_id")).select(
            *self.WITHOUT_ID.schema.names
        )
        batch.write(self.WITHOUT_ID, without_id.distinct())


class BaselineTable(AdUpsertJob):
    """Maintains the baseline incrementally from the ads that each batch inserts or updates."""

    ADS = Table.upserted(
        "ads", (*ad_fields(*GRADING_COLUMNS, "date"), MESSAGE_ID), "unique_id"
    )
    TABLES = (ADS, MODEL_TOTALS)
    REPLACED_COLUMNS = GRADING_COLUMNS

    def baseline(self) -> DataFrame:
        return means_from_totals(self.store.read(MODEL_TOTALS))

    def _seed(self, batch: Batch, ads: DataFrame) -> None:
        stored_ads = batch.write(self.ADS, ads)
        batch.write(MODEL_TOTALS, group_totals(stored_ads, MODEL, METRICS))

    def _apply(self, batch: Batch, messages: DataFrame) -> None:
        updates = materialize(self._updates(messages))
        batch.write(self.ADS, updates)
        batch.write(MODEL_TOTALS, compute_total_deltas(updates, MODEL, METRICS))


class InsightsTable(AdUpsertJob):
    """Maintains the graded ads, regrading them against the updated baseline after each batch."""

    ADS = Table.upserted(
        "insights", (*INSIGHT_FIELDS, MESSAGE_ID, Field("starting_deal")), "unique_id"
    )
    CHANGES = Table(
        "changes",
        (WRITTEN_IN, *map(Field, ("unique_id", "old_deal", "new_deal", "cause"))),
    )
    TABLES = (ADS, MODEL_TOTALS, CHANGES)
    REPLACED_COLUMNS = (*GRADING_COLUMNS, "deal", "starting_deal")

    def insights(self) -> DataFrame:
        return self.store.read(self.ADS).select(*INSIGHT_COLUMNS)

    def grade_changes(self) -> DataFrame:
        """Return the net grade changes since the initial load, one row per changed ad.

        The `cause` is 'new_ad', 'new_version' or 'baseline'.
        """
        cause = (
            when(isnull("starting_deal"), "new_ad")
            .when(isnotnull("message_id"), "new_version")
            .otherwise("baseline")
        )
        grade_changed = ~col("deal").eqNullSafe(col("starting_deal"))
        return (
            self.store.read(self.ADS)
            .filter((col(WRITTEN_IN.name) > 0) & grade_changed)
            .select("unique_id", "starting_deal", "deal", cause)
            .toDF("unique_id", "old_deal", "new_deal", "cause")
        )

    def change_log(self) -> DataFrame:
        """Return the grade changes made by each batch, numbered from 1 in `delivery`."""
        return self.store.read(self.CHANGES).withColumnRenamed(
            WRITTEN_IN.name, "delivery"
        )

    def _seed(self, batch: Batch, ads: DataFrame) -> None:
        ads = materialize(ads.select(*SHORT_COLUMNS, "message_id"))
        totals = batch.write_measured(MODEL_TOTALS, group_totals(ads, MODEL, METRICS))
        graded = grade(
            ads, DEAL_SCORECARD, totals.reduced_to(means_from_totals(totals.frame))
        )
        batch.write(self.ADS, graded.withColumn("starting_deal", col("deal")))

    def _apply(self, batch: Batch, messages: DataFrame) -> None:
        updates = materialize(self._updates(messages))
        batch.write(MODEL_TOTALS, compute_total_deltas(updates, MODEL, METRICS))
        means = write_and_measure(means_from_totals(batch.read(MODEL_TOTALS)))
        grade_changed = ~col("deal").eqNullSafe(col("old_deal"))

        # Regrade stored ads during the scan, so only those whose grade changed are joined.
        stored_ads = self.store.read(self.ADS).drop(WRITTEN_IN.name)
        changed_ads = grade(
            stored_ads.withColumnRenamed("deal", "old_deal"), DEAL_SCORECARD, means
        ).filter(grade_changed)
        baseline_changes = materialize(changed_ads.withColumn("cause", lit("baseline")))
        baseline_changes = baseline_changes.join(updates, "unique_id", "anti")

        cause = when(col("action") == "inserted", "new_ad").otherwise("new_version")
        tracking_columns = {"cause": cause, "starting_deal": col(old("starting_deal"))}
        graded_updates = (
            grade(updates, DEAL_SCORECARD, means)
            .withColumns(tracking_columns)
            .select(*baseline_changes.columns)
        )
        upserts = baseline_changes.union(graded_updates)
        batch.write(self.ADS, upserts)
        batch.write(
            self.CHANGES,
            upserts.filter(grade_changed).withColumnRenamed("deal", "new_deal"),
        )


def _merge_updates(job: AdUpsertJob, data_dir: str) -> None:
    spark = job.store.spark
    job.start_from(get_latest_ads(read_table(spark, data_dir, "raw_ads")))
    job.merge(read_table(spark, data_dir, "ad_updates"))


def merge_ad_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the current ads, upsert the updates, and return all ads with their merge action."""
    table = AdTable(spark, output_dir or scratch_path(spark, "ads"))
    _merge_updates(table, data_dir)
    return table.ads()


def baseline_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the baseline of the current ads, then update it incrementally from the changed ads."""
    table = BaselineTable(spark, output_dir or scratch_path(spark, "baseline"))
    _merge_updates(table, data_dir)
    return table.baseline()


def regrade_after_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the insights, merge the updates, and return the grades that are new or changed."""
    table = InsightsTable(spark, output_dir or scratch_path(spark, "insights"))
    _merge_updates(table, data_dir)
    return table.grade_changes()


def price_drop_notices(
    spark: SparkSession, data_dir: str, min_share: float = 0.05
) -> DataFrame:
    """Return stored ads whose price an update lowers by at least `min_share`, with their new grade.

    The update must have the same make and model; otherwise the id was reused for another car.
    Grades use the baseline from before the updates.
    """
    columns = [*GRADING_COLUMNS, "date"]
    stored_ads = materialize(
        get_latest_ads(read_table(spark, data_dir, "raw_ads"), columns)
    )
    candidates = latest_messages(read_table(spark, data_dir, "ad_updates")).select(
        *columns
    )
    is_same_model = array(*MODEL) == array(*map(old, MODEL))
    drop_ratio = try_divide(col("old_price") - col("price"), col("old_price"))
    price_drops = materialize(
        select_upserts(stored_ads, candidates, "unique_id", ["date"])
        .filter(is_same_model & (col("price") > 0) & (col("old_price") > 0))
        .select(*GRADING_COLUMNS, "old_price", drop_ratio.alias("cut_share"))
        .filter(col("cut_share") >= min_share - _SHARE_TOLERANCE)
    )
    return grade(
        price_drops, DEAL_SCORECARD, baseline(stored_ads, MODEL, METRICS)
    ).select(
        "unique_id",
        *MODEL,
        "old_price",
        col("price").alias("new_price"),
        "cut_share",
        "deal",
    )
