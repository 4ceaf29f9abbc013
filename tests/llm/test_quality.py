import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import expr

from forecourt.llm import queries, queries_sql
from forecourt.llm.measurements import with_measurements
from forecourt.llm.quality_model import QualityModel
from forecourt.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    POLICIES,
    QualityResultsTable,
    QualityPolicy,
)
from tests.helpers import table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


def test_edge_case_measurements_match_reference(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS * 2,
            "a a",
            "a",
            "a a a",
            "a a a a",
            generate_text(1, 250_000),
            "",
        ],
    )
    rows = collect_sorted(
        with_measurements(with_conflicting_columns(docs, "N_WORDS").coalesce(1))
    )
    assert all(reference_counts(row["text"]).items() <= row.items() for row in rows)
    assert_conflicting_columns_preserved(rows)


def test_sample_verdicts_match_reference_counts_and_labels(sample, sample_documents):
    rows = collect_sorted(queries.quality_verdicts(*sample))
    for row, document in zip(rows, sample_documents, strict=True):
        counts = reference_counts(document["text"])
        assert all(row[name] == counts[name] for name in row.keys() & counts.keys())
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        assert row["base_failed"] == (n_words < 50 or 2 * n_repeat_words > n_words)
        assert not (row["base_failed"] and row["kept"])
    labels = table_rows(sample.dir, "labels")
    clean_rows = [
        rows[label["doc_id"]] for label in labels if label["quality"] > label["toxic"]
    ]
    assert np.mean([row["kept"] for row in clean_rows if not row["base_failed"]]) > 0.97


# Synthetic texts with deliberate quality defects, paired with the rules they should fail.
QUALITY_CASES = [
    (generate_text(1, 50) + ".", []),
    (generate_text(1, 49) + ".", ["few_words"]),
    (None, ["few_words"]),
    (generate_text(1, 50) + "#####.", []),
    (generate_text(1, 50) + "######.", ["many_symbols"]),
    (generate_text(1, 60).upper() + ".", ["shouting"]),
    (generate_text(1, 30).upper() + ".", ["few_words", "shouting"]),
    (generate_text(1, 60) + " Stupid idiots.", ["abusive"]),
    (f"{generate_text(1, 30)}.\n" * 2, ["repeated_phrases", "repeated_lines"]),
    (generate_text(1, 60), ["open_lines"]),
    (generate_text(1, 60).replace(" ", " and "), ["dominant_word", "open_lines"]),
]


def test_verdicts_match_sql_on_sample_and_edge_cases(spark, sample_documents, tmp_path):
    texts = [
        *(row["text"] for row in sample_documents),
        *EDGE_CASE_TEXTS,
        *(text for text, _ in QUALITY_CASES),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{tmp_path}/*/*.parquet'")
        expected = connection.sql(queries_sql.QUALITY_VERDICTS)
        columns = expected.columns
        rows = expected.fetchall()
    result = queries.quality_verdicts(spark, str(tmp_path))
    assert result.columns == columns and sorted(result.collect()) == sorted(rows)


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ledger"))
    QualityResultsTable.record(
        with_conflicting_columns(
            documents(spark, [text for text, _ in QUALITY_CASES]), "failures"
        ),
        path,
    )
    return QualityResultsTable.read(spark, path)


def test_stored_results_list_failed_rules_and_support_policy_comparison(ledger):
    rows = collect_sorted(ledger.verdicts())
    assert [row["failed_rules"] for row in rows] == [
        failed for _, failed in QUALITY_CASES
    ]
    assert [row["doc_id"] for row in rows if row["kept"]] == [0, 3, 9]
    changes = {
        row[:2]: row.documents
        for row in ledger.changes(BASE_POLICY, CURRENT_POLICY).collect()
    }
    assert changes == {(True, True): 3, (True, False): 4, (False, False): 4}
    with pytest.raises(ValueError, match="newer_rule"):
        ledger.verdicts(QualityPolicy(4, ("newer_rule",)))


def test_ablations_count_documents_removed_by_only_one_rule(ledger):
    ablations = {
        row.rule: row[2:] for row in ledger.ablations([CURRENT_POLICY]).collect()
    }
    assert ablations["few_words"] == (3, 3, 2, 49)
    assert ablations["shouting"] == (3, 2, 1, 60)
    assert ablations["repeated_lines"] == (3, 1, 0, 0)
    assert ablations["open_lines"] == (3, 2, 1, 119)


def test_sample_ablations_have_one_row_per_policy_and_rule(sample):
    expected = sum(len(policy.fatal) + len(policy.minor) for policy in POLICIES)
    assert queries.quality_rule_ablations(*sample).count() == expected


def test_results_table_has_one_entry_per_input_row(spark):
    assert (
        QualityResultsTable.record(documents(spark, ["a"] * 3, [None, 1, 1]))
        .verdicts()
        .count()
        == 3
    )
    assert QualityResultsTable.record(documents(spark, [])).ablations().collect() == []


def test_scores_match_reference_regularised_discriminant_analysis(spark):
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + n / 50 for n in (40, 90)
    ]
    rows = [
        (*x.tolist(), label) for label, points in enumerate(classes) for x in points
    ]
    labelled_df = spark.createDataFrame(
        rows, "a double, b double, c double, quality int"
    )
    model = QualityModel.fit(
        labelled_df, features=["a", "b", "c"], pooling=0.3, shrinkage=0.2
    )

    scale = np.vstack(classes).std(axis=0)
    scatters = [
        np.cov((points / scale).T, bias=True) * len(points) for points in classes
    ]
    densities = []
    for points, scatter in zip(classes, scatters):
        covariance = (0.7 * scatter + 0.3 * sum(scatters)) / (
            0.7 * len(points) + 0.3 * len(rows)
        )
        covariance = 0.8 * covariance + 0.2 * np.trace(covariance) / 3 * np.eye(3)
        centred = (np.vstack(classes) - points.mean(axis=0)) / scale
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            len(points) * np.exp(-distances / 2) / np.linalg.det(covariance) ** 0.5
        )
    scores = [row.score for row in model.score(labelled_df).collect()]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-4)


def test_held_out_labels_are_predicted_without_leakage(sample, tmp_path):
    rows = collect_sorted(queries.quality_scores(*sample))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    labels = [
        (row["quality"], rows[row["doc_id"]])
        for row in table_rows(sample.dir, "labels")
    ]
    for expected_label in (0, 1):
        held_out = [
            row for label, row in labels if label == expected_label and row["held_out"]
        ]
        assert np.mean([row["predicted"] == expected_label for row in held_out]) > 0.85

    flipped_label = expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels_df = sample.spark.read.parquet(f"{sample.dir}/labels.parquet")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample.dir}/documents.parquet")
    rescored_rows = collect_sorted(queries.quality_scores(sample.spark, str(tmp_path)))
    scores = [row["score"] for row in rows]
    assert [row["score"] for row in rescored_rows] == pytest.approx(scores, abs=1e-8)


@pytest.mark.parametrize(
    "label, scores", [("NULL", {0.5}), ("1", {1.0}), ("0", {0.0}), ("doc_id", None)]
)
def test_scores_every_row_with_few_or_no_labels(spark, label, scores):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, generate_text(1, 50_000)], [None, 0, 1, *[5] * 9]
    )
    features_df = with_measurements(with_conflicting_columns(docs, "score")).withColumn(
        "quality", expr(label)
    )
    model = QualityModel.fit(features_df)
    rows = collect_sorted(model.score(features_df.drop("quality")))
    assert len(rows) == 12 and all(0 <= row["score"] <= 1 for row in rows)
    assert scores in (None, {row["score"] for row in rows})
    assert_conflicting_columns_preserved(rows)
    assert model.score(features_df.limit(0)).collect() == []
