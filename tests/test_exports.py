"""Tests for exported files as read by downstream consumers. All lines here are synthetic."""

import json
import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from forecourt.cars_sql import INSIGHTS
from forecourt.operators.sampling import sample_records
from forecourt.plans.exports import (
    format_export,
    insights_sample_json,
    unload_and_format_run,
    unload_insights_csv,
)
from forecourt.plans.exports_sql import UNLOAD_AND_FORMAT_RUN
from forecourt.schemas import INSIGHT_COLUMNS, Field
from forecourt.sources.csv_records import parse_csv_records, write_csv
from forecourt.sources.lines import read_continued_lines
from tests.helpers import (
    assert_same_rows,
    index_by_id,
    run_sql,
    isolated_session,
    collect_stage_metrics,
    write_gzip,
    write_tables,
    read_output_lines,
)
from tests.made_up import format_export_line


def test_csv_is_escaped_and_never_quoted(spark, tmp_path):
    row = (' a,"b" \\ é\n', None, 0, 12.5, date(2023, 1, 2))
    df = spark.createDataFrame([row], "a string, b string, c int, d double, e date")
    assert tuple(write_csv(df, str(tmp_path)).first()) == row
    assert read_output_lines(tmp_path) == [
        r' a\,"b" \\ é' + "\\",
        ",,0,12.5,2023-01-02",
    ]


def test_csv_export_overwrites_output_and_supports_single_file(spark, tmp_path):
    write_csv(spark.range(100, numPartitions=4), str(tmp_path))
    write_csv(spark.range(8, numPartitions=4), str(tmp_path), single_file=True)
    assert len(list(tmp_path.glob("part-*.gz"))) == 1
    assert sorted(read_output_lines(tmp_path)) == list("01234567")


def test_null_marker_is_configurable(spark):
    lines_df = spark.createDataFrame([("a,NULL,",)], "line string")
    parsed_df = parse_csv_records(
        lines_df, [Field("x"), Field("y"), Field("z")], "x", null_text="NULL"
    )
    assert tuple(parsed_df.select("x", "y", "z").first()) == ("a", None, "")


def test_formatted_json_has_typed_fields_and_unescaped_unicode(spark, tmp_path):
    valid_line = format_export_line(
        {"unique_id": "a", "city": "Logroño🚗", "price": "0", "car_type": "van"}
    )
    invalid_line = format_export_line({"unique_id": "b", "year": "n/a"})
    write_gzip(tmp_path / "csv" / "export.gz", [valid_line, invalid_line, "cut,off"])
    for _ in range(2):
        export = format_export(spark, f"{tmp_path}/csv", f"{tmp_path}/out")

    (line,) = read_output_lines(tmp_path / "out" / "json")
    assert (
        '"city":"Logroño🚗"' in line and '"price":0.0' in line and '"year":null' in line
    )
    assert len(json.loads(line)) == 16 and json.loads(line)["carType"] == "van"
    assert export.rejected_lines == 2
    reasons_df = export.rejects.select("line", "reason")
    assert dict(reasons_df.collect()) == {
        invalid_line: "bad_value",
        "cut,off": "malformed",
    }


def test_insights_sample_is_representative(data, tmp_path):
    insights = index_by_id(
        run_sql(data.dir, f"SELECT {', '.join(INSIGHT_COLUMNS)} FROM {INSIGHTS}")
    )
    sample = index_by_id(insights_sample_json(*data, str(tmp_path), fraction=0.25))
    assert all(row == insights[unique_id] for unique_id, row in sample.items())

    sample_counts = Counter(row["deal"] for row in sample.values())
    for deal, num_ads in Counter(row["deal"] for row in insights.values()).items():
        assert abs(sample_counts[deal] - num_ads / 4) <= 2 * math.sqrt(num_ads)
    for record in map(json.loads, read_output_lines(tmp_path)):
        assert "uniqueId" in record and None not in record.values()


def test_sample_depends_on_seed_not_partitioning(spark):
    def collect_sample(num_partitions, seed):
        df = spark.range(10000, numPartitions=num_partitions)
        return set(sample_records(df, "id", 0.01, seed).collect())

    assert (
        collect_sample(1, seed=1)
        == collect_sample(7, seed=1)
        != collect_sample(1, seed=2)
    )
    with pytest.raises(ValueError):
        sample_records(spark.range(1), "id", fraction=5, seed=0)


def test_unload_and_format_preserve_line_breaks_by_default(spark, tmp_path):
    cities = dict(zip("abcde", ["Two\nLines", "\r\n\n", "\\n", "ends in \\", "\\\n"]))
    ads = [
        {"record_id": 0, "unique_id": ad_id, "city": city}
        for ad_id, city in cities.items()
    ]
    unload_insights_csv(spark, write_tables(tmp_path, raw_ads=ads), f"{tmp_path}/csv")
    export = format_export(spark, f"{tmp_path}/csv", f"{tmp_path}/out")
    assert dict(export.records.select("unique_id", "city").collect()) == cities
    assert export.rejected_lines == 0


def test_baseline_above_broadcast_threshold_adds_no_extra_ads_scan(spark, tmp_path):
    def make_ad_version(n):
        ad_id = n % 400
        model = [None, "common", f"rare {ad_id}"][ad_id % 3]
        return {
            "record_id": n,
            "unique_id": str(ad_id or ""),
            "make": "m",
            "model": model,
            "price": n,
        }

    ads = [
        make_ad_version(n) | {"mileage": n % 7 * 40_000 or None} for n in range(4000)
    ] * 2
    data_dir = write_tables(tmp_path, raw_ads=ads)
    session = isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"})
    result, records_read = collect_stage_metrics(
        session, lambda: unload_and_format_run(session, data_dir), "inputRecords"
    )
    assert_same_rows(result, run_sql(data_dir, UNLOAD_AND_FORMAT_RUN))
    assert len(ads) <= records_read < 3 * len(ads)


def test_multiline_records_are_reassembled_across_splits_and_batches_but_not_files(
    spark, tmp_path
):
    records = [f"{n}" + "\\\n" * (n % 5) + "\\\\" * (n % 2) for n in range(40)] + [
        "cut off\\"
    ]
    write_gzip(tmp_path / "a.gz", records)
    write_gzip(tmp_path / "b.gz", records)
    (tmp_path / "plain.csv").write_text("\n".join(records))
    for split_size in ("50", "128m"):
        conf = {
            "files.maxPartitionBytes": split_size,
            "execution.arrow.maxRecordsPerBatch": "2",
        }
        conf |= {"files.openCostInBytes": "0", "files.minPartitionNum": "1"}
        session = isolated_session(
            spark, {f"spark.sql.{key}": value for key, value in conf.items()}
        )
        rows = read_continued_lines(session, str(tmp_path)).collect()
        assert sorted(row.line for row in rows) == sorted(records * 3)


def test_large_uncompressed_file_is_reassembled_without_full_shuffle(spark, tmp_path):
    records = [f"{n}\\\nsecond line" for n in range(3000)]
    records.insert(1000, "longer than three splits" + "\\\n" * 20_000)
    (tmp_path / "plain.csv").write_text("\n".join(records))
    conf = {"files.maxPartitionBytes": "10k", "shuffle.partitions": "1"}
    session = isolated_session(
        spark, {f"spark.sql.{key}": value for key, value in conf.items()}
    )
    lines_df = read_continued_lines(session, str(tmp_path)).select(
        "line", spark_partition_id()
    )
    lines, partition_ids = zip(*lines_df.collect())
    assert sorted(lines) == sorted(records)
    assert max(Counter(partition_ids).values()) < len(records) / 4
