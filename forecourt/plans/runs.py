"""The two end-to-end pipelines, from JSON feed files to user-facing JSON output."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.cars import DEAL_SCORECARD, METRICS, MODEL
from forecourt.functions.values import try_cast_strict
from forecourt.operators.baseline import baseline
from forecourt.operators.dedup import (
    audit_duplicates,
    keep_any,
    keep_latest,
    require_deduplicated,
)
from forecourt.operators.scoring import MissingValuePolicy, grade
from forecourt.plans.exports import format_export, write_sample
from forecourt.schemas import (
    AD_COLUMNS,
    DOUBLE,
    INT,
    LONG,
    SHORT_COLUMNS,
    TEXT,
    Field,
    ad_fields,
)
from forecourt.scratch import write_and_measure, scratch_scope
from forecourt.sources.csv_records import write_csv
from forecourt.sources.json_records import infer_fields, parse_text_fields
from forecourt.sources.lines import read_lines
from forecourt.sources.tables import write_table
from forecourt.streaming.ingest import load_feed

log = logging.getLogger(__name__)

# The inferred-schema job keeps native JSON types. The id comes first, then the columns by name.
_LIGHT_FIELDS = tuple(
    Field(field.name, {INT: LONG, DOUBLE: DOUBLE}.get(field.type, TEXT))
    for field in ad_fields("unique_id", *sorted(set(SHORT_COLUMNS) - {"unique_id"}))
)


def run_feed_to_insights(
    spark: SparkSession, feed_dir: str, output_dir: str
) -> DataFrame:
    """Load, deduplicate, audit, grade, export and format the feed; return the final JSON records.

    Writes `load` (the raw table and rejected lines), `dedup`, `audit`, `insights`, `csv` and
    `formatted` under `output_dir`. Each file is loaded once and every later stage overwrites its
    output, so the job is safe to rerun after an interruption or when new files arrive.
    """
    with scratch_scope(spark):
        raw_ads = (
            load_feed(spark, feed_dir, f"{output_dir}/load").raw().select(*AD_COLUMNS)
        )

        def verify_deduplicated(written_ads: DataFrame) -> None:
            audit = audit_duplicates(
                {"raw": raw_ads, "dedup": written_ads}, "unique_id"
            )
            require_deduplicated(write_table(audit, f"{output_dir}/audit"), "dedup")

        # Files have no load order, so break ties on date using the column values.
        latest_ads = keep_latest(raw_ads, ["unique_id"], ["date", *SHORT_COLUMNS])
        ads = write_table(latest_ads, f"{output_dir}/dedup", verify=verify_deduplicated)

        graded = grade(
            ads.select(*SHORT_COLUMNS), DEAL_SCORECARD, baseline(ads, MODEL, METRICS)
        )
        write_csv(write_table(graded, f"{output_dir}/insights"), f"{output_dir}/csv")

    export = format_export(spark, f"{output_dir}/csv", f"{output_dir}/formatted")
    if export.rejected_lines:
        raise RuntimeError(
            f"{export.rejected_lines} exported lines could not be read back"
        )
    return export.records


@dataclass(frozen=True)
class LightRun:
    """Result of `run_inferred_schema`: graded ads, ad count, written sample and inferred fields."""

    insights: DataFrame
    ads: int
    sample: DataFrame
    fields: DataFrame

    def result(self) -> DataFrame:
        return self.insights


def run_inferred_schema(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    fraction: float = 0.01,
    seed: int = 0,
) -> LightRun:
    """Explore a feed using an inferred schema, no cleaning and an arbitrary version of each ad.

    Zeros are graded as valid values. Writes the inferred `schema` and a JSON `sample` under
    `output_dir`.
    """
    lines = read_lines(spark, feed_dir, reused=True)
    fields = write_table(infer_fields(lines), f"{output_dir}/schema")
    # Deduplication is nondeterministic; materialize it so means, grades and sample use the same rows.
    deduplicated = write_and_measure(
        keep_any(_parse_with_inferred_schema(lines, fields), "unique_id")
    )
    log.info("%d ads after deduplication", deduplicated.rows)

    scorecard = DEAL_SCORECARD.treating(MissingValuePolicy.ZERO_AS_VALUE)
    insights = grade(
        deduplicated.frame, scorecard, baseline(deduplicated.frame, MODEL, METRICS)
    )
    sample = write_sample(insights, f"{output_dir}/sample", fraction, seed)
    return LightRun(insights, deduplicated.rows, sample, fields)


def _parse_with_inferred_schema(lines: DataFrame, fields: DataFrame) -> DataFrame:
    """Parse the ad fields present in the inferred schema, filling the other columns with null.

    Integer fields inferred as long are cast directly. All others are validated value by value.
    """
    is_ad_field = col("field").isin([field.json_name for field in _LIGHT_FIELDS])
    inferred_types = dict(
        fields.filter(is_ad_field).select("field", "inferred_type").collect()
    )

    def cast_field(field: Field) -> Column:
        if field.json_name not in inferred_types:
            return lit(None).cast(field.type)
        raw_value = col(f"record.{field.json_name}")
        if field.type == LONG and inferred_types[field.json_name] == "long":
            return raw_value.cast(LONG)
        return try_cast_strict(raw_value, field.type)

    present_fields = [
        field for field in _LIGHT_FIELDS if field.json_name in inferred_types
    ]
    parsed_records = parse_text_fields(lines, present_fields).dropna(subset="record")
    return parsed_records.select(
        *(cast_field(field).alias(field.name) for field in _LIGHT_FIELDS)
    )
