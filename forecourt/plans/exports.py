"""Jobs that export insights as CSV and JSON and detect changes between exports."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, regexp_count, struct, unix_date

from forecourt.operators.dedup import keep_latest
from forecourt.operators.sampling import sample_records
from forecourt.operators.snapshots import (
    distinct_days,
    compute_lifetimes,
    diff_snapshots,
    estimate_survival,
)
from forecourt.operators.standardize import (
    filter_accepted,
    filter_rejected,
    drop_raw_input,
)
from forecourt.plans.grading import graded_ads
from forecourt.schemas import (
    DESCRIBED_EXPORT_FIELDS,
    EXPORT_FIELDS,
    INSIGHT_COLUMNS,
    RECORD_NAMES,
    SAMPLE_NAMES,
)
from forecourt.scratch import materialize, scratch_path, scratch_scope
from forecourt.sources.csv_records import parse_csv_records, write_csv
from forecourt.sources.json_records import write_json
from forecourt.sources.lines import read_continued_lines, read_lines
from forecourt.sources.tables import read_table, write_measured, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FormattedExport:
    """The JSON records read back after writing, and the rejected input lines."""

    records: DataFrame
    rejects: DataFrame
    rejected_lines: int

    def result(self) -> DataFrame:
        return self.records


def format_export(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    descriptions: bool = False,
    single_lines: bool = False,
) -> FormattedExport:
    """Convert the CSV files in `csv_dir` to typed JSON Lines with native nulls.

    Overwrites `json` and `rejects` in `output_dir`. An escaped newline is part of the field value.
    Set `single_lines` for exports without escaped newlines, so that a line truncated after a
    backslash is rejected without consuming the next one. Set `descriptions` for exports that
    include descriptions; each record then also gets `csv_lines`, the number of lines it spanned.
    """
    fields = DESCRIBED_EXPORT_FIELDS if descriptions else EXPORT_FIELDS
    lines_df = (read_lines if single_lines else read_continued_lines)(spark, csv_dir)
    columns = [field.name for field in fields]
    if descriptions:
        lines_df = lines_df.withColumn("csv_lines", regexp_count("line", lit("\n")) + 1)
        columns.append("csv_lines")
    with scratch_scope(spark):
        parsed_df = materialize(
            drop_raw_input(parse_csv_records(lines_df, fields)), "parsed"
        )
        records_df = write_json(
            filter_accepted(parsed_df).select(*columns),
            f"{output_dir}/json",
            RECORD_NAMES,
        )
        rejected_df = filter_rejected(parsed_df).select(
            "file_name", "reason", "bad_fields", "line"
        )
        written_rejects = write_measured(rejected_df, f"{output_dir}/rejects")
    log.info("%d records of %s were rejected", written_rejects.rows, csv_dir)
    return FormattedExport(records_df, written_rejects.frame, written_rejects.rows)


def write_sample(
    insights_df: DataFrame, path: str, fraction: float, seed: int
) -> DataFrame:
    """Overwrite `path` with a random sample as JSON, using camelCase names and omitting nulls."""
    sample_df = sample_records(insights_df, "unique_id", fraction, seed)
    return write_json(sample_df, path, SAMPLE_NAMES, omit_nulls=True)


def unload_insights_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    descriptions: bool = False,
) -> DataFrame:
    """Export the insights as gzip CSV, overwriting any previous export, and read them back.

    With `descriptions`, each ad's `content_chunk` is the second field.
    """
    path = output_dir or scratch_path(spark, "export")
    *columns, _ = (
        f.name for f in (DESCRIBED_EXPORT_FIELDS if descriptions else EXPORT_FIELDS)
    )
    with scratch_scope(spark):
        return write_csv(graded_ads(spark, data_dir, columns), path, single_file)


def unload_and_format_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export graded ads with descriptions to `csv`, then convert them to JSON in `formatted`."""
    path = output_dir or scratch_path(spark, "unload-and-format")
    unload_insights_csv(spark, data_dir, f"{path}/csv", descriptions=True)
    return format_export(
        spark, f"{path}/csv", f"{path}/formatted", descriptions=True
    ).records


def insights_sample_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible random sample of the insights for manual review, and read it back."""
    path = output_dir or scratch_path(spark, "sample")
    with scratch_scope(spark):
        return write_sample(graded_ads(spark, data_dir), path, fraction, seed)


def export_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid export lines, which yield no record and would look like removed ads."""
    rejected_df = filter_rejected(
        parse_csv_records(read_table(spark, data_dir, "export_lines"))
    )
    return write_table(
        rejected_df.select("line_id", "exported_on", "reason", "bad_fields", "line"),
        output_dir or scratch_path(spark, "export-quarantine"),
    )


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, changed and removed between consecutive full exports."""
    lines_df = read_table(spark, data_dir, "export_lines")
    records_df = keep_latest(
        filter_accepted(parse_csv_records(lines_df)),
        ["exported_on", "unique_id"],
        ["line_id"],
    ).select("exported_on", *INSIGHT_COLUMNS)
    export_dates = distinct_days(lines_df, col("exported_on"))
    return diff_snapshots(records_df, "unique_id", "exported_on", export_dates).select(
        "exported_on",
        "unique_id",
        "change",
        col("old.deal").alias("old_deal"),
        col("new.deal").alias("new_deal"),
        col("old.price").alias("old_price"),
        col("new.price").alias("new_price"),
    )


def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long ads remain in the exports, grouped by initial deal grade.

    An ad counts as removed at the first export after its last appearance; gaps are ignored. For
    each `deal` and `days`, `staying` is the Kaplan-Meier estimate of the share of ads that remain
    longer. Ads that are still listed are right-censored at their observed duration.
    """
    lines_df = read_table(spark, data_dir, "export_lines")
    export_dates = distinct_days(lines_df, col("exported_on"))
    first_deal = max_by("deal", struct(-unix_date("exported_on"), "line_id")).alias(
        "deal"
    )
    records_df = filter_accepted(parse_csv_records(lines_df))
    return estimate_survival(
        compute_lifetimes(
            records_df, "unique_id", "exported_on", export_dates, first_deal
        ),
        "deal",
    )
