import math
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from forecourt.llm import queries
from forecourt.llm.token_counts import (
    UnigramCounter,
    to_log_probabilities,
    with_token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

TOY_VOCAB = {
    " ": -2,
    "a": -2,
    "b": -2,
    "ab": -4,
    " a": -3,
    "bab": -5,
    "abba": -9,
    "aaa": -1,
    "éa": -4,
}


def reference_token_count(text, scores):
    """Count tokens with character-level Viterbi over the whole text, without pre-tokens or a trie."""
    text = f" {text}" if text else ""
    byte_cost = round(1000 * (10 - min(scores.values())))
    best = [(0, 0)]
    for end in range(1, len(text) + 1):
        n_bytes = len(text[end - 1].encode())
        paths = [(best[-1][0] + n_bytes * byte_cost, best[-1][1] + n_bytes)]
        for start in range(max(0, end - 16), end):
            if (score := scores.get(text[start:end])) is not None:
                paths.append(
                    (best[start][0] + round(-1000 * score), best[start][1] + 1)
                )
        best.append(min(paths))
    return best[-1][1]


@settings(deadline=None)
@given(
    st.lists(st.text("ab é", max_size=12) | st.text("abé", min_size=40, max_size=80))
)
def test_trie_counts_match_reference_viterbi(texts):
    counts, _ = UnigramCounter(TOY_VOCAB).count(pa.array(texts, pa.string()))
    assert counts.tolist() == [reference_token_count(text, TOY_VOCAB) for text in texts]


def test_segmentation_ties_are_broken_by_fewest_tokens():
    assert UnigramCounter(TOY_VOCAB, prefix="").count(pa.array(["ab"]))[0].tolist() == [
        1
    ]


def test_unigram_vocabulary_scores_are_used_unchanged(pieces):
    scores = {" ": -1.5, "a": -1.0, "b": -1.25, "ab": -2.5}
    ids = {piece: i for i, piece in enumerate(scores)}
    unigram = replace(pieces, ids=ids, scores=list(scores.values()))
    assert to_log_probabilities(unigram) == scores
    assert UnigramCounter.of(unigram).count(pa.array(["ab"]))[0].tolist() == [3]


def test_sample_token_counts_match_unigram_tokenizer(sample, sample_documents, pieces):
    scores = to_log_probabilities(pieces)
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    rounded = [(piece, round(1000 * score) - 1e-3) for piece, score in scores.items()]
    byte_pieces = [(f"<0x{byte:02X}>", -1e5) for byte in range(256)]
    model = Unigram(
        [("<unk>", 0), *rounded, *byte_pieces], unk_id=0, byte_fallback=True
    )
    expected = [
        len(model.tokenize(" " + document["text"])) for document in sample_documents
    ]
    assert [
        row["n_tokens"]
        for row in collect_sorted(queries.document_token_counts(*sample))
    ] == expected

    budget = (
        queries.token_budget(*sample)
        .groupBy("level")
        .sum("documents", "tokens")
        .collect()
    )
    assert sorted(budget) == [
        (level, len(expected), sum(expected)) for level in range(3)
    ]


def test_edge_case_rows_are_counted_without_truncation(spark, pieces):
    texts = [*EDGE_CASE_TEXTS * 2, "x" * 30_000, " " * 5000, generate_text(1, 10_000)]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "n_tokens"
    )
    counter = UnigramCounter.of(pieces)
    scores = to_log_probabilities(pieces)
    rows = collect_sorted(with_token_counts(docs, counter))
    assert [row["n_tokens"] for row in rows] == [
        reference_token_count(row["text"], scores) for row in rows
    ]
    assert len(rows) == len(texts)
    assert_conflicting_columns_preserved(rows)
    assert with_token_counts(documents(spark, []), counter).collect() == []
