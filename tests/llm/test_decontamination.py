import random
import re

import duckdb
import pytest

from forecourt.llm import queries, queries_sql
from forecourt.llm.decontamination import Decontaminator
from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

WORDS = [f"w{n}" for n in range(20)]
PASSAGE = " ".join(WORDS[:13])
BENCHMARK_ITEMS = [
    (10, " ".join(WORDS)),
    (9, PASSAGE),
    (9, PASSAGE),
    (2, "Two wörds"),
    (None, "unnamed"),
]
BENCHMARK_ITEMS += [(3, None), (4, "?!")]
# Each case is (text, word count, matched word count, matched item IDs, contaminated).
CASES = [
    (", ".join(WORDS[1:16]).upper(), 15, 15, [10], True),
    (" ".join(WORDS[:12]) + " x", 13, 0, [], False),
    (f"{generate_text(1, 247)} {PASSAGE}", 260, 13, [9, 10], True),
    (f"{generate_text(1, 248)} {PASSAGE}", 261, 13, [9, 10], False),
    (f"{generate_text(2, 100_000)} two-wörds", 100_002, 2, [2], False),
    (f"{PASSAGE} " * 3000, 39000, 39000, [9, 10], True),
    ("TWO WÖRDS two", 3, 0, [], False),
    ("an unnamed item", 3, 1, [], True),
    (None, 0, 0, [], False),
    ("", 0, 0, [], False),
]
TEXTS = [case[0] for case in CASES]


def benchmark(spark, items=BENCHMARK_ITEMS):
    ids = [item[0] for item in items]
    texts = [item[1] for item in items]
    return documents(spark, texts, ids).toDF("item_id", "text")


def assert_agrees_with_sql(spark, data_dir, glob_suffix=""):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet{glob_suffix}'"
            )
        expected = connection.sql(queries_sql.BENCHMARK_CONTAMINATION).fetchall()
    result = queries.benchmark_contamination(spark, str(data_dir))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    assert sorted(result.collect()) == sorted(expected) and any(
        row[-1] for row in expected
    )


def test_sample_matches_reference_sql(sample):
    assert_agrees_with_sql(*sample)


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    documents(spark, [*TEXTS, *EDGE_CASE_TEXTS]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    items = [*BENCHMARK_ITEMS, *enumerate(EDGE_CASE_TEXTS, 100)]
    benchmark(spark, items).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert_agrees_with_sql(spark, tmp_path, "/*.parquet")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 700])
def test_report_is_independent_of_broadcast_size(cramped, broadcast_bytes):
    decontaminator = Decontaminator(benchmark(cramped), broadcast_bytes=broadcast_bytes)
    rows = collect_sorted(
        decontaminator.report(
            with_conflicting_columns(documents(cramped, TEXTS), "n_hit")
        )
    )
    columns = ("text", "n_words", "n_hit", "items", "contaminated")
    assert [tuple(row[name] for name in columns) for row in rows] == CASES
    assert_conflicting_columns_preserved(rows)


def test_remove_documents_filters_by_text_not_id(spark):
    docs = documents(spark, [PASSAGE, "fine", "fine"] * 2, [None] * 3 + [1] * 3)
    clean_rows = collect_sorted(Decontaminator(benchmark(spark)).remove_documents(docs))
    assert [tuple(row.values()) for row in clean_rows] == [(None, "fine")] * 2 + [
        (1, "fine")
    ] * 2


def test_remove_spans_preserves_surrounding_text(spark):
    texts = [
        f"😀 Before: {' - '.join(WORDS).upper()}. After two wörds!",
        "Clean.",
        None,
    ]
    rows = collect_sorted(
        Decontaminator(benchmark(spark)).remove_spans(documents(spark, texts))
    )
    assert [row["text"] for row in rows] == ["😀 Before: . After !", "Clean.", None]


def test_empty_inputs_produce_no_matches(spark):
    assert Decontaminator(benchmark(spark)).report(documents(spark, [])).collect() == []
    docs = documents(spark, [PASSAGE])
    assert Decontaminator(benchmark(spark, [])).remove_documents(docs).count() == 1


@pytest.mark.parametrize("window", [1, 2, 3, 5])
def test_items_with_shared_prefixes_match_brute_force_search(spark, window):
    rng = random.Random(window)
    items, texts = (
        [rng.choices("abcde", k=rng.randint(0, max_length)) for _ in range(count)]
        for count, max_length in [(12, 7), (300, 30)]
    )
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    report = Decontaminator(benchmark_df, window).report(
        documents(spark, list(map(" ".join, texts)))
    )
    for row, text in zip(collect_sorted(report), texts, strict=True):
        matches = [
            (item_id, range(start, start + width))
            for item_id, item in enumerate(items)
            if (width := min(window, len(item)))
            for item_start in range(len(item) - width + 1)
            for start in range(len(text))
            if text[start : start + width] == item[item_start : item_start + width]
        ]
        assert row["items"] == sorted({item_id for item_id, _ in matches})
        assert row["n_hit"] == len(
            {position for _, span in matches for position in span}
        )


def test_scan_tokenizes_each_text_once(spark, tmp_path):
    documents(spark, [PASSAGE]).write.parquet(f"{tmp_path}/docs")
    decontaminator = Decontaminator(benchmark(spark))
    packed = decontaminator._pack(spark.read.parquet(f"{tmp_path}/docs"))
    assert physical_plan(decontaminator._findings(packed)).count("translate(") == 1
