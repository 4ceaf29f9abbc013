"""Tests for table layouts: full overwrites, partition overwrites and shuffle-free joins."""

import os
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from forecourt.plans.deduplication import deduplicate_ads
from forecourt.plans.grading import deal_insights, insights_preview
from forecourt.plans.layouts import ads_by_date_folders, colocated_ad_tables
from forecourt.plans.markets import monthly_insights_backfill
from tests.helpers import assert_same_rows, physical_plan, records, write_tables


def get_changed_partitions(path, files_before):
    return {file.parent.name for file in files_before ^ set(path.glob("*/part-*"))}


@pytest.mark.parametrize("job", [deduplicate_ads, deal_insights, colocated_ad_tables])
def test_rerun_is_idempotent(awkward, tmp_path, job):
    expected = records(job(*awkward, str(tmp_path)))
    assert_same_rows(job(*awkward, str(tmp_path)), expected)


def test_partial_overwrite_changes_only_selected_date_partitions(awkward, tmp_path):
    report = records(ads_by_date_folders(*awkward, str(tmp_path)))
    files_before = set(tmp_path.glob("*/part-*"))
    rerun_df = ads_by_date_folders(
        *awkward, str(tmp_path), dates=[date(2023, 1, 31), None]
    )
    assert_same_rows(rerun_df, report)
    expected_partitions = {"date=2023-01-31", "date=__HIVE_DEFAULT_PARTITION__"}
    assert get_changed_partitions(tmp_path, files_before) == expected_partitions


def test_full_overwrite_drops_stale_partitions(awkward, tmp_path):
    ads_by_date_folders(*awkward, f"{tmp_path}/ads")
    input_dir = write_tables(
        tmp_path / "tables", raw_ads=[{"record_id": 1, "unique_id": "a"}]
    )
    report_df = ads_by_date_folders(awkward.spark, input_dir, f"{tmp_path}/ads")
    assert list(map(tuple, report_df.collect())) == [(None, 1, 1, 1.0)]


def test_backfill_overwrites_only_selected_month(awkward, tmp_path):
    snapshots = records(monthly_insights_backfill(*awkward, str(tmp_path)))
    files_before = set(tmp_path.glob("*/part-*"))
    rerun_df = monthly_insights_backfill(
        *awkward, str(tmp_path), month_ends=[date(2023, 2, 28)]
    )
    assert_same_rows(rerun_df, snapshots)
    assert get_changed_partitions(tmp_path, files_before) == {"as_of=2023-02-28"}


def test_colocated_tables_join_without_shuffle(awkward):
    assert "Exchange" not in physical_plan(colocated_ad_tables(*awkward))


def test_colocated_tables_accept_relative_output_path(awkward, tmp_path):
    colocated_ad_tables(*awkward, os.path.relpath(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {"ads", "baseline", "scores"}


@pytest.mark.parametrize(("job", "writes"), [(deal_insights, 1), (insights_preview, 0)])
def test_grading_writes_wide_rows_only_to_output_table(
    awkward, monkeypatch, job, writes
):
    def spy_write(df):
        written_columns.append(df.columns)
        return DataFrameWriter(df)

    written_columns = []
    monkeypatch.setattr(type(awkward.spark.range(0)), "write", property(spy_write))
    assert job(*awkward).collect()
    assert sum("color" in columns for columns in written_columns) == writes
