import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.merge_dropout import PieceCodec, decode, encode
from forecourt.llm.mixing import splitmix64
from forecourt.llm.vocabulary import PIECE_MODEL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

TEXTS = (
    st.text() | st.text("the rains\n") | st.text("aeinrst", min_size=60, max_size=200)
)


@pytest.fixture(scope="module")
def processor():
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(pieces):
    return PieceCodec(pieces, dropout=0.3)


def encode_texts(codec, texts, key=7):
    return codec.encode(
        pa.array(texts, pa.string()), pa.array([key] * len(texts))
    ).to_pylist()


def reference_encode(pieces, text, key, dropout):
    """Encode with naive BPE-dropout, rescanning the whole text for merges after every step."""
    symbols = list(enumerate(f" {text}" if text else ""))
    skipped = set()
    while candidates := [
        (-pieces.scores[pieces.ids[left + right]], start, left + right, i)
        for i, ((start, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
        if left + right in pieces.ids and (start, left + right) not in skipped
    ]:
        _, start, piece, i = min(candidates)
        if splitmix64(splitmix64(key, start), pieces.ids[piece]) < dropout * 2**64:
            skipped.add((start, piece))
        else:
            symbols[i : i + 2] = [(start, piece)]
    ids_per_symbol = (
        (
            [pieces.ids[piece]]
            if piece in pieces.ids
            else [pieces.byte_ids[b] for b in piece.encode()]
        )
        for _, piece in symbols
    )
    return [token for ids in ids_per_symbol for token in ids]


@settings(deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_dropout_encoding_matches_reference_and_round_trips(pieces, codec, texts):
    ids = encode_texts(codec, texts)
    assert ids == [reference_encode(pieces, text, 7, 0.3) for text in texts]
    decoded = codec.decode(pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_zero_dropout_matches_sentencepiece(pieces, processor, sample_documents):
    texts = [text for text in EDGE_CASE_TEXTS[1:] if "▁" not in text] + [
        " " * 999,
        "ab" * 999,
        "=" * 65,
    ]
    texts += [document["text"] for document in sample_documents]
    assert encode_texts(PieceCodec(pieces, dropout=0), texts) == processor.encode(texts)


def test_token_count_increases_with_dropout_up_to_character_level(pieces):
    text = generate_text(1, 500)
    counts = [
        len(encode_texts(PieceCodec(pieces, rate), [text])[0])
        for rate in (0, 0.1, 0.5, 1)
    ]
    assert counts == sorted(set(counts)) and counts[-1] == len(text) + 1


def test_sentencepiece_decodes_the_encoded_sample(sample, sample_documents, processor):
    rows = collect_sorted(queries.piece_encodings(*sample))
    texts = [document["text"] for document in sample_documents]
    assert processor.decode([row["token_ids"] for row in rows]) == texts
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_segmentations_vary_with_seed_and_id_but_not_with_partitions(spark, codec):
    docs = documents(spark, [generate_text(1, 80)] * 6)
    runs = [(docs.coalesce(1), 1), (docs.repartition(5), 1), (docs, 2)]
    baseline, repartitioned, reseeded = (
        [tuple(row["token_ids"]) for row in collect_sorted(encode(df, codec, seed))]
        for df, seed in runs
    )
    assert baseline == repartitioned and len({*baseline, *reseeded}) == 12


def test_edge_case_rows_round_trip(spark, codec):
    texts = [*EDGE_CASE_TEXTS * 2, "a" * 50_000, generate_text(1, 150_000)]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *range(len(texts) - 1)]), "token_ids"
    )
    rows = collect_sorted(decode(encode(docs, codec).drop("text"), codec))
    assert [row["text"] for row in rows] == [text or "" for text in texts]
    assert_conflicting_columns_preserved(rows)
    assert decode(encode(documents(spark, []), codec), codec).collect() == []


def test_decode_handles_null_empty_special_and_invalid_ids(spark, codec, pieces):
    id_lists = [
        None,
        [],
        [1, pieces.ids[" the"], 2],
        [-5, None, 10**6, pieces.byte_ids[0xFF]],
    ]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<long>"
    )
    assert [row["text"] for row in collect_sorted(decode(df, codec))] == [
        None,
        "",
        "the",
        "\ufffd" * 4,
    ]
