"""Feed validation and strict, all-or-nothing file loading.

For permissive loading, which keeps the valid lines of every file, see `streaming.ingest.FeedLoader`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from forecourt.functions.text import is_blank
from forecourt.functions.values import utc_day
from forecourt.operators.dedup import keep_latest
from forecourt.operators.skew import join_lookup
from forecourt.operators.standardize import filter_accepted, filter_rejected
from forecourt.schemas import AD_COLUMNS, AD_FIELDS, LINE_ID, LONG, Field
from forecourt.scratch import materialize, scratch_path
from forecourt.sources.json_records import infer_fields, parse_records
from forecourt.sources.store import Store, Table
from forecourt.sources.tables import read_table, write_table


class StrictLoader:
    """Processes each file once and loads it only if every line is valid.

    Rows and load outcomes are committed atomically, so after an interruption a file is either
    fully recorded or not recorded at all. A failed file must be resubmitted under a new name.
    """

    RAW = Table("raw", (LINE_ID, Field("file_name"), *AD_FIELDS))
    OUTCOMES = Table(
        "outcomes",
        (
            Field("file_name"),
            Field("lines", LONG),
            Field("bad_lines", LONG),
            Field("first_bad_line_id", LONG),
            Field("status"),
            Field("rows_loaded", LONG),
        ),
    )

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path, [self.RAW, self.OUTCOMES])

    def load(self, lines_df: DataFrame) -> None:
        """Load the files in `lines_df` (line_id, file_name, line) that have no recorded outcome."""
        with self.store.batch() as batch:
            if not batch.is_first:
                processed_files_df = self.outcomes().select("file_name")
                lines_df = join_lookup(
                    lines_df, processed_files_df, ["file_name"], "anti"
                )
            parsed_df = materialize(
                parse_records(lines_df).select(
                    "line_id", "file_name", "reason", *AD_COLUMNS
                )
            )
            outcomes = batch.write_measured(self.OUTCOMES, self._outcomes_of(parsed_df))
            failed_files_df = outcomes.frame.filter(col("status") == "failed").select(
                "file_name"
            )
            valid_df = join_lookup(
                parsed_df, outcomes.reduced_to(failed_files_df), ["file_name"], "anti"
            )
            batch.write(self.RAW, valid_df)

    def raw(self) -> DataFrame:
        return self.store.read(self.RAW)

    def outcomes(self) -> DataFrame:
        return self.store.read(self.OUTCOMES)

    @staticmethod
    def _outcomes_of(parsed_df: DataFrame) -> DataFrame:
        all_valid = count("reason") == 0
        return parsed_df.groupBy("file_name").agg(
            count("*").alias("lines"),
            count("reason").alias("bad_lines"),
            F.min(when(isnotnull("reason"), col("line_id"))).alias("first_bad_line_id"),
            when(all_valid, "loaded").otherwise("failed").alias("status"),
            when(all_valid, count("*")).otherwise(0).alias("rows_loaded"),
        )


def load_files_all_or_nothing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed files, rejecting any file with an invalid line, and return per-file outcomes."""
    loader = StrictLoader(spark, output_dir or scratch_path(spark, "strict-load"))
    loader.load(read_table(spark, data_dir, "ad_feed"))
    return loader.outcomes()


def feed_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines with their rejection reason so that senders can fix them."""
    rejected_df = filter_rejected(parse_records(read_table(spark, data_dir, "ad_feed")))
    return write_table(
        rejected_df.select("line_id", "file_name", "reason", "bad_fields", "line"),
        output_dir or scratch_path(spark, "quarantine"),
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's line count into rejected, superseded and current ad versions.

    The current version of an ad has the latest date, then the latest delivery time, then the
    highest line id. A file with no current lines no longer contributes to the insights.
    """
    version = ["date", "delivered_at", "line_id"]
    parsed_df = parse_records(read_table(spark, data_dir, "ad_feed"))
    lines_df = materialize(
        parsed_df.select("file_name", "reason", "unique_id", *version)
    )
    line_counts_df = lines_df.groupBy("file_name").agg(
        count("*").alias("lines"), count("reason").alias("rejected")
    )
    current_counts_df = (
        keep_latest(filter_accepted(lines_df), ["unique_id"], version)
        .groupBy("file_name")
        .count()
    )
    current_count = coalesce("count", lit(0))
    return line_counts_df.join(current_counts_df, "file_name", "left").select(
        *line_counts_df.columns,
        (col("lines") - col("rejected") - current_count).alias("superseded"),
        current_count.alias("current_ads"),
    )


def feed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed field with its inferred type and first delivery date to detect schema drift."""
    first_seen = utc_day(F.min("delivered_at")).alias("first_seen")
    return infer_fields(read_table(spark, data_dir, "ad_feed"), first_seen)


def feed_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded values per column that were missing, nulled as blank, truncated or kept."""
    column_stats = []
    for field in AD_FIELDS:
        raw_value = col(f"record.{field.json_name}")
        too_long = (
            (length(raw_value) > field.width) & ~is_blank(raw_value)
            if field.width
            else lit(False)
        )
        blank_count = count_if(is_blank(raw_value))
        truncated_count = count_if(too_long)
        column_stats.append(
            struct(
                lit(field.name).alias("column_name"),
                (count("*") - count(raw_value)).alias("absent"),
                blank_count.alias("blanked"),
                truncated_count.alias("cut"),
                (count(raw_value) - blank_count - truncated_count).alias("kept"),
            )
        )
    valid_df = filter_accepted(parse_records(read_table(spark, data_dir, "ad_feed")))
    return valid_df.agg(array(*column_stats).alias("reports")).select(inline("reports"))
