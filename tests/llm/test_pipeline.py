"""All addresses in these tests are synthetic."""

import pytest
from pyspark.sql.functions import expr, length, lit

import corpus_pipeline
from forecourt.cli import main
from forecourt.llm.__main__ import JOBS
from forecourt.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import (
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

LONG = generate_text(1, 40_000)
QUESTION = generate_text(2, 20)


def make_corpus(spark, texts, ids=None):
    docs = documents(spark, texts, ids).withColumn(
        "lang", expr("IF(doc_id = 0, NULL, 'ka')")
    )
    metadata = {
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return with_conflicting_columns(
        docs.withColumns(metadata), "spans", "score", "fingerprint", "token_ids"
    )


@pytest.fixture
def tables(spark, tmp_path):
    benchmark_df = documents(spark, [QUESTION]).toDF("item_id", "text")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, tables):
    clean_text = generate_text(3, 60)
    email_body = generate_text(4, 60)
    texts = [
        clean_text,
        LONG,
        None,
        "",
        "42",
        LONG + " too",
        f"{generate_text(5, 60)} {QUESTION}",
    ]
    texts += [f"{email_body} a@example.org", clean_text]
    make_corpus(spark, texts, [*range(8), 0]).write.parquet(
        f"{tables}/documents.parquet"
    )
    rows = collect_sorted(corpus_pipeline.run(spark, tables, f"{tables}/out"))

    stage_dfs = [
        spark.read.parquet(f"{tables}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert {tuple(df.columns) for df in stage_dfs[:-1]} == {DOCUMENT_COLUMNS}
    ids_by_stage = [
        [row["doc_id"] for row in collect_sorted(df)] for df in stage_dfs[:3]
    ]
    assert ids_by_stage == [[0, 0, 1, 5, 6, 7], [0, 1, 6, 7], [0, 1, 7]]
    assert [row["text"] for row in rows] == [clean_text, LONG, f"{email_body} [EMAIL]"]
    assert all(row["lossless"] and row["n_chars"] == len(row["text"]) for row in rows)


@pytest.mark.parametrize("number, kept", list(enumerate([3, 3, 6, 6, 6])))
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tables, number, kept):
    _, stage = corpus_pipeline.STAGES[number]
    docs = make_corpus(
        spark, [None, None, "", "kalo mi", "kalo mi", LONG], [None, None, 1, 2, 2, 3]
    )
    assert stage(spark, docs, tables).count() == kept
    assert stage(spark, make_corpus(spark, []), tables).collect() == []


def test_cli_runs_single_operator(spark, tables):
    make_corpus(spark, ["the"]).write.parquet(f"{tables}/documents.parquet")
    main(["piece_encodings", tables, "--dropout", "1", "--save", f"{tables}/ids"], JOBS)
    assert spark.read.parquet(f"{tables}/ids").first()[:3] == (0, 4, True)
