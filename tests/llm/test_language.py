import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import expr

from forecourt.llm import language, queries
from forecourt.llm.language import MAX_NGRAM_LENGTH, LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

GREEK = str.maketrans("aeiou", "αειου")
TRAINING = [(generate_text(n, 30), "ka") for n in range(12)]
TRAINING += [(generate_text(50 + n, 30).translate(GREEK), "kα") for n in range(8)]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(pa.table(list(zip(*rows)), ["text", "lang"]))


@pytest.fixture(scope="module")
def model(cramped):
    noise = [
        (None, "ka"),
        ("123", "digits"),
        (generate_text(99, 30), None),
        *TRAINING[:1] * 50,
    ]
    return LanguageModel.fit(
        with_conflicting_columns(make_labelled_df(cramped, TRAINING + noise), "label")
    )


def reference_kernel(left, right):
    def extract_ngrams(text):
        text = f" {text.lower()}"
        lengths = range(1, MAX_NGRAM_LENGTH + 1)
        return {
            text[start : start + n]
            for n in lengths
            for start in range(len(text) - n + 1)
        }

    left, right = list(map(extract_ngrams, left)), list(map(extract_ngrams, right))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, monkeypatch
):
    # Use enough hash bits to avoid n-gram collisions in these texts.
    monkeypatch.setattr(language, "_GRAM_BITS", 24)
    model = LanguageModel.fit(make_labelled_df(spark, TRAINING))
    train_texts = [text for text, _ in TRAINING]
    test_texts = ["kalo", "Mι", "tu kαlο", generate_text(70, 3)]
    targets = np.array(
        [[lang == name for name in model.languages] for _, lang in TRAINING]
    )
    dual_coefs = np.linalg.solve(
        reference_kernel(train_texts, train_texts) + 0.01 * np.eye(len(train_texts)),
        targets,
    )
    odds = np.exp(10 * reference_kernel(test_texts, train_texts) @ dual_coefs)
    scores = [
        row["score"]
        for row in collect_sorted(model.predict(documents(spark, test_texts)))
    ]
    assert scores == pytest.approx(odds.max(axis=1) / (odds.sum(axis=1) + 1), abs=0.002)


def plain_spectrum(text):
    buckets, hashes = set(), [0] * MAX_NGRAM_LENGTH
    for code_point in map(ord, f" {pc.utf8_lower(text).as_py()}"):
        hashes = [
            ((h ^ h >> 15) + code_point) * 0x9E3779B1 % 2**32 for h in (0, *hashes[:-1])
        ]
        buckets.update(h >> 14 for h in hashes)
    return sorted(buckets)


def test_presence_vectors_count_each_ngram_once_regardless_of_prior_texts():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 4 + [
        generate_text(1, 12_000),
        generate_text(2, 30),
        "",
    ]
    ngrams = np.array(plain_spectrum(generate_text(3, 30)))
    vectors = np.vstack(
        [
            chunk.copy()
            for chunk in language._iter_presence_vectors(pa.array(texts), ngrams)
        ]
    )
    for vector, spectrum in zip(vectors, map(plain_spectrum, texts), strict=True):
        scale = np.array([len(spectrum)], np.float32) ** -0.5
        assert np.array_equal(vector, np.isin(ngrams, spectrum) * scale)


def test_in_vocabulary_ngrams_are_not_sorted(monkeypatch):
    text = generate_text(1, 500)
    sort_spy = Mock(wraps=np.sort)
    monkeypatch.setattr(np, "sort", sort_spy)
    (vectors,) = language._iter_presence_vectors(
        pa.array([text]), np.array(plain_spectrum(text))
    )
    assert vectors.all()
    assert sum(call.args[0].size for call in sort_spy.call_args_list) == 0


def test_predicts_held_out_languages_accurately(sample, sample_documents):
    rows = collect_sorted(queries.document_languages(*sample))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    pairs = zip(rows, sample_documents, strict=True)
    correct = [
        row["lang_pred"] == document["lang"]
        for row, document in pairs
        if row["held_out"]
    ]
    assert np.mean(correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = documents(spark, [generate_text(n, 30) for n in range(30)])
    lang = expr("IF(crc32(string(doc_id)) % 3 = 1, 'held out', 'seen')")
    docs.withColumn("lang", lang).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.document_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in rows} == {"seen"}


def test_predicts_language_only_for_texts_with_letters(spark, model):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "1 " * 400_000 + generate_text(1, 20).translate(GREEK),
    ]
    rows = collect_sorted(
        model.predict(with_conflicting_columns(documents(spark, texts), "score"))
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letter == (0 < row["score"] <= 1)
    assert len(rows) == len(texts) and rows[-1]["lang_pred"] == "kα"
    assert_conflicting_columns_preserved(rows)


def test_unknown_scripts_and_unwanted_languages_are_rejected(spark, model):
    docs = documents(
        spark,
        [
            generate_text(80, 9),
            generate_text(81, 9).translate(GREEK),
            "漢字だけ",
            "42",
            None,
        ],
    )
    assert [row["doc_id"] for row in collect_sorted(model.accept(docs))] == [0, 1]
    assert [
        row["doc_id"] for row in collect_sorted(model.accept(docs, wanted=["kα"]))
    ] == [1]


def test_accepts_mixed_language_text_only_if_both_languages_are_allowed(spark):
    model = LanguageModel.fit(
        make_labelled_df(spark, [("kalo", "latin"), ("καλο", "greek")])
    )
    docs = documents(spark, ["kalo καλο"])
    assert model.predict(docs).first().score < 0.5
    assert model.accept(docs).count() == 1
    assert [model.accept(docs, wanted=[name]).count() for name in model.languages] == [
        0,
        0,
    ]


def test_model_fit_on_empty_table_predicts_undetermined(spark, model):
    empty_model = LanguageModel.fit(make_labelled_df(spark, TRAINING).limit(0))
    docs = documents(spark, ["words", "42"])
    assert {row[2:] for row in empty_model.predict(docs).collect()} == {("und", 0.0)}
    assert empty_model.accept(docs).collect() == [(0, "words")]
    assert model.predict(documents(spark, [])).collect() == []


def test_breaks_language_ties_alphabetically(spark):
    tied_model = LanguageModel.fit(
        make_labelled_df(spark, [("kalo mi", "b"), ("kalo mi", "a")])
    )
    assert tied_model.predict(documents(spark, ["kalo mi"])).first().lang_pred == "a"
