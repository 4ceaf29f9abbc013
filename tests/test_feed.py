"""Tests for feed file ingestion. All input lines, including malformed ones, are synthetic."""

import json
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from forecourt.plans.feed import StrictLoader
from forecourt.sources.json_records import infer_fields, parse_records
from forecourt.sources.lines import read_lines
from forecourt.sources.tables import read_table
from forecourt.streaming.ingest import FeedLoader, load_feed
from tests.helpers import Stopped, frame, write_gzip, write_tables


def make_ad_json(unique_id, **fields):
    return json.dumps({"uniqueId": unique_id, **fields})


def create_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_assigns_first_matching_reject_reason(spark):
    expected = {
        make_ad_json("a", price="12.5", year="2010", doors=" ", model=308): (
            None,
            None,
        ),
        make_ad_json("a")[:-1]: ("malformed", None),
        make_ad_json(" ", year="n/a"): ("missing_id", None),
        json.dumps({"UniqueId": "a"}): ("missing_id", None),
        make_ad_json("a", year=12.0, date="2023-02-30", mileage=2**31): (
            "bad_value",
            "date,mileage,year",
        ),
    }
    parsed_rows = parse_records(create_lines_df(spark, expected)).collect()
    assert {row.line: (row.reason, row.bad_fields) for row in parsed_rows} == expected
    valid_row = parsed_rows[0]
    assert (valid_row.price, valid_row.year, valid_row.doors, valid_row.model) == (
        12.5,
        2010,
        None,
        "308",
    )


def test_schema_inference_picks_narrowest_compatible_type(spark):
    lines = [
        '{"n": 1, "wide": 1, "huge": 1, "quoted": 1, "flag": true, "list": [], "N": {}}',
        '{"no": null}',
        '{"n": "x", "n": -2, "wide": 1e2, "huge": 9223372036854775808, "quoted": "\\u0031"}',
    ]
    types_df = infer_fields(create_lines_df(spark, lines)).select(
        "field", "inferred_type"
    )
    assert dict(types_df.collect()) == {
        "n": "long",
        "wide": "double",
        "huge": "double",
        "quoted": "string",
        "flag": "boolean",
        "list": "array",
        "N": "struct",
        "no": "string",
    }


def test_loads_each_file_once_and_preserves_duplicate_lines(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "load")
    write_gzip(
        feed_dir / "first.json.gz", [make_ad_json("a"), make_ad_json("a"), "cut off"]
    )
    load_feed(spark, str(feed_dir), output_dir)
    write_gzip(feed_dir / "second.json.gz", [make_ad_json("b"), make_ad_json(None)])
    load_feed(spark, str(feed_dir), output_dir)
    outcomes_df = load_feed(spark, str(feed_dir), output_dir).result()
    assert dict(outcomes_df.collect()) == {"loaded": 3, "malformed": 1, "missing_id": 1}


def test_loads_single_file_and_raises_on_missing_path(spark, tmp_path):
    write_gzip(tmp_path / "ads.gz", [make_ad_json("a")])
    assert load_feed(spark, f"{tmp_path}/ads.gz", f"{tmp_path}/load").raw().count() == 1
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_feed(spark, f"{tmp_path}/asd.gz", f"{tmp_path}/other")


def test_exceeding_max_rejects_fails_without_loading_rows(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "load")
    write_gzip(feed_dir / "ads.json.gz", [make_ad_json("a"), "cut off"])
    with pytest.raises(StreamingQueryException, match="TooManyRejectsError"):
        load_feed(spark, str(feed_dir), output_dir, max_rejects=0)
    assert FeedLoader(spark, output_dir).raw().isEmpty()


@pytest.mark.parametrize(
    ("sizes", "tasks"),
    [([1000, 3], [4, 1]), ([1000] * 4, [1] * 4)],
    ids=["outsized", "even"],
)
def test_only_oversized_gzip_files_are_repartitioned(
    spark, tmp_path, monkeypatch, sizes, tasks
):
    monkeypatch.setattr("forecourt.sources.lines.SMALL_GZIP_BYTES", 500)
    for file_index, size in enumerate(sizes):
        write_gzip(tmp_path / f"{file_index}.gz", range(size))
    file_stats_df = (
        read_lines(spark, str(tmp_path))
        .withColumn("task", spark_partition_id())
        .groupBy("file_name")
        .agg(count("line"), count_distinct("task"))
    )
    assert [row[1:] for row in sorted(file_stats_df.collect())] == list(
        zip(sizes, tasks)
    )


def test_feed_table_with_single_row_group_is_repartitioned(spark, tmp_path):
    rng = random.Random(0)
    lines = [
        {"line_id": line_id, "line": rng.randbytes(500).hex()}
        for line_id in range(3000)
    ]
    feed_df = read_table(spark, write_tables(tmp_path, ad_feed=lines), "ad_feed")
    rows_per_partition = Counter(feed_df.select(spark_partition_id()).collect())
    assert len(rows_per_partition) == 4 and rows_per_partition.total() == 3000


def test_strict_loader_resumes_with_unprocessed_files(spark, tmp_path, stops):
    feed_lines = [
        ("good", make_ad_json("a")),
        ("spoiled", make_ad_json("b")),
        ("spoiled", "cut off"),
        ("late", make_ad_json("c")),
    ]
    rows = [
        {"line_id": n, "file_name": name, "line": line}
        for n, (name, line) in enumerate(feed_lines)
    ]
    loader = StrictLoader(spark, str(tmp_path))
    loader.load(frame(spark, "ad_feed", rows[:3]))
    stops.plan(tmp_path, batch=2)
    with pytest.raises(Stopped):
        loader.load(frame(spark, "ad_feed", rows))
    loader.load(frame(spark, "ad_feed", rows))

    assert sorted(row.unique_id for row in loader.raw().collect()) == ["a", "c"]
    loaded_counts = loader.outcomes().select("file_name", "rows_loaded").collect()
    assert sorted(map(tuple, loaded_counts)) == [
        ("good", 1),
        ("late", 1),
        ("spoiled", 0),
    ]


@pytest.mark.parametrize("size", [1, 1 << 30])
def test_max_rejects_applies_per_file_at_any_batch_size(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(
        "forecourt.sources.tables.micro_batch_bytes", lambda spark: size
    )
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "load")
    for name in "abc":
        write_gzip(feed_dir / f"{name}.gz", [make_ad_json(name), "cut off"])
    assert load_feed(spark, str(feed_dir), output_dir, max_rejects=1).raw().count() == 3
    write_gzip(feed_dir / "d.gz", [make_ad_json("d"), "cut", "off"])
    with pytest.raises(StreamingQueryException, match="d.gz: 2 bad lines"):
        load_feed(spark, str(feed_dir), output_dir, max_rejects=1)


def test_malformed_detection_matches_python_json_on_fuzzed_lines(spark):
    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    rng, lines = random.Random(0), set()
    fragments = [
        *'{}[]",:\\ 0.e-',
        "",
        "null",
        '"x":[1',
        "],",
        "},{",
        '"model":1.50',
        make_ad_json("b"),
    ]
    for _ in range(6000):
        line = make_ad_json(
            "a", model=1.5, extra=[{"make": -2}, None], city='"model": 1'
        )
        for _ in range(rng.randint(1, 4)):
            pos = rng.choice([0, len(line), len(line), rng.randrange(len(line))])
            line = line[:pos] + rng.choice(fragments) + line[pos + rng.randrange(2) :]
        lines.add(line)
    reasons = dict(
        parse_records(create_lines_df(spark, lines)).select("line", "reason").collect()
    )
    assert [
        line for line in lines if (reasons[line] == "malformed") == is_json_object(line)
    ] == []


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    raw_values = [
        "1.10",
        "1.1",
        "12345678.5",
        "1e999",
        "-0",
        "308",
        '{"model":1.10}',
        "true",
    ]
    lines = [
        f'{{"uniqueId": "a", "model" : {value}, "price": 1e3}}' for value in raw_values
    ]
    parsed_df = parse_records(create_lines_df(spark, lines)).select("model", "price")
    assert parsed_df.collect() == [(value, 1000.0) for value in raw_values]


def test_oversized_gzip_file_is_decompressed_once_when_reused(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("forecourt.sources.lines.SMALL_GZIP_BYTES", 500)
    write_gzip(tmp_path / "large.gz", range(1000))
    lines_df = read_lines(spark, str(tmp_path), reused=True)
    write_gzip(tmp_path / "large.gz", [])
    assert lines_df.count() == 1000
