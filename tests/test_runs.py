"""Tests for the end-to-end jobs. All feed lines, including malformed ones, are synthetic."""

import json
import re
from collections import defaultdict
from statistics import fmean

import pytest

from forecourt.cars import GRADES
from forecourt.plans import runs
from forecourt.schemas import camel_case
from tests.helpers import (
    Stopped,
    index_by_id,
    table_rows,
    write_gzip,
    read_output_lines,
)

CITY_WITH_SPECIAL_CHARS = ' Two\nLines, "quoted" \\n '


def make_car_ad_json(unique_id, **fields):
    return json.dumps({"uniqueId": unique_id, "make": "Avor", "model": "One", **fields})


def stop(*_arguments, **_options):
    raise Stopped


def test_feed_to_insights_resumes_after_failures_and_ingests_new_files(
    spark, tmp_path, monkeypatch
):
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "run"
    expensive_ad = make_car_ad_json("dear", price=30000, mileage=300000, year=2000)
    write_gzip(
        feed_dir / "1.gz",
        [
            expensive_ad,
            expensive_ad,
            make_car_ad_json("cheap", date="2023-01-01", price=99999),
            "{",
        ],
    )
    for stage in ("grade", "format_export"):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(runs, stage, stop)
            runs.run_feed_to_insights(spark, str(feed_dir), str(output_dir))
    updates = {
        "date": "2023-01-02",
        "mileage": 1000,
        "year": 2020,
        "city": CITY_WITH_SPECIAL_CHARS,
    }
    write_gzip(
        feed_dir / "2.gz",
        [
            make_car_ad_json("cheap", price=2000, **updates),
            make_car_ad_json("cheap", price=1, **updates),
        ],
    )

    actual = index_by_id(
        runs.run_feed_to_insights(spark, str(feed_dir), str(output_dir))
    )
    assert {key: row["deal"] for key, row in actual.items()} == {
        "cheap": "Good",
        "dear": "Bad",
    }
    assert actual["cheap"].items() >= (updates | {"price": 2000.0}).items()
    audit = spark.read.parquet(str(output_dir / "audit")).collect()
    assert sorted(map(tuple, audit)) == [("dedup", 2, 2), ("raw", 2, 5)]


def normalize_light_value(column_name, value):
    """Convert a JSON value to the column value expected from `run_inferred_schema`."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    if column_name in ("mileage", "year", "doors"):
        return int(text) if re.fullmatch(r"-?\d+", text) else None
    if column_name == "price":
        return float(text) if re.fullmatch(r"-?\d+(\.\d+)?", text) else None
    return text


def parse_json_objects(lines):
    for line in lines:
        try:
            parsed = json.loads(line)
        except ValueError:
            continue
        if isinstance(parsed, dict):
            yield parsed


def compute_light_grade(ad, ads):
    group_key = (ad["make"], ad["model"])
    group = [other for other in ads if (other["make"], other["model"]) == group_key]
    points = 0
    for metric, direction, threshold in (
        ("mileage", -1, 50000),
        ("price", -1, 4000),
        ("year", 1, 3),
    ):
        known_values = [other[metric] for other in group if other[metric]]
        if None in group_key or not known_values:
            return "Bad"
        points += (
            ad[metric] is not None
            and direction * (ad[metric] - fmean(known_values)) > threshold
        )
    return GRADES[points]


def test_inferred_schema_run_grades_one_intact_record_per_ad(data, tmp_path):
    lines = [row["line"] for row in table_rows(data.dir, "ad_feed")]
    write_gzip(tmp_path / "feed" / "1.gz", lines[::2])
    write_gzip(tmp_path / "feed" / "2.gz", lines[1::2])
    run = runs.run_inferred_schema(
        data.spark, f"{tmp_path}/feed", f"{tmp_path}/run", fraction=0.5
    )

    columns = run.insights.drop("deal").columns
    versions = defaultdict(list)
    for raw_ad in parse_json_objects(lines):
        version = {
            name: normalize_light_value(name, raw_ad.get(camel_case(name)))
            for name in columns
        }
        versions[version["unique_id"]].append(version)
    ads = index_by_id(run.insights)
    assert ads.keys() == versions.keys() and run.ads == len(ads)
    for unique_id, ad in ads.items():
        assert {name: ad[name] for name in columns} in versions[unique_id]
        assert ad["deal"] == compute_light_grade(ad, ads.values())

    sampled = list(map(json.loads, read_output_lines(tmp_path / "run" / "sample")))
    assert len(ads) / 3 <= len(sampled) <= 2 * len(ads) / 3
    for record in sampled:
        ad = ads[record.get("uniqueId")]
        assert record == {
            camel_case(name): ad[name] for name in ad if ad[name] is not None
        }


def test_inferred_schema_run_handles_schema_drift(spark, tmp_path):
    write_gzip(
        tmp_path / "feed" / "1.gz",
        ['{"uniqueId": 7, "year": "old", "year": 2010, "x": 1}'],
    )
    run = runs.run_inferred_schema(spark, f"{tmp_path}/feed", f"{tmp_path}/run")
    ad = run.insights.first()
    assert (ad.unique_id, ad.year, ad.price, ad.deal) == ("7", 2010, None, "Bad")
    assert {row.field for row in run.fields.collect()} == {"uniqueId", "year", "x"}
