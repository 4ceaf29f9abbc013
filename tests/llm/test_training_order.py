import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.feistel import FeistelPermutation
from forecourt.llm.shard_files import Manifest, to_arrow_location, read_sequences
from forecourt.llm.training_order import ByteTokenizer, write_training_shards
from forecourt.llm.vocabulary import read_byte_ranks
from tests.helpers import isolated_session
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteTokenizer(read_byte_ranks())


@pytest.fixture(scope="module")
def bpe(tokenizer):
    ranks = tokenizer.ranks
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def read_stored_documents(shard_dir):
    """Read the shards and return each document's token IDs in the original corpus order."""
    manifest = Manifest.read(shard_dir)
    slots = manifest.order.forward(np.arange(manifest.sequences))
    stream = np.vstack(list(read_sequences(shard_dir)))[slots].ravel()
    assert (stream[manifest.tokens :] == manifest.end_of_text).all()
    end_offsets = np.flatnonzero(stream[: manifest.tokens] == manifest.end_of_text)
    return [ids[:-1].tolist() for ids in np.split(stream, end_offsets + 1)[:-1]]


@given(st.integers(0, 3000), st.integers(-(2**63), 2**64))
def test_permutation_is_bijective_for_any_size_and_key(size, key):
    permutation = FeistelPermutation(size, key)
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size)) == permutation.inverse(slots).tolist()


def test_permutation_decorrelates_adjacent_indices_in_large_domain():
    slots_a, slots_b = (
        FeistelPermutation(3 * 10**10, key).forward(np.arange(20_000)) for key in (1, 2)
    )
    assert np.histogram(slots_a, 10, (0, 3 * 10**10))[0].min() > 1800
    assert (
        abs(np.corrcoef([slots_a[1:], slots_a[:-1], slots_b[1:]])[0, 1:]).max() < 0.03
    )


@settings(deadline=None, max_examples=15)
@given(texts=st.lists(st.text("  as'1!\n\t\u00a0é\x1c"), min_size=100))
def test_pretokenization_matches_gpt2_pattern(tokenizer, bpe, texts):
    batch = pa.record_batch({"part": [0] * len(texts), "text": texts})
    stream = b"".join(
        run for rows in tokenizer.runs([batch]) for run in rows["tokens"].to_pylist()
    )
    expected = [
        n for text in texts for n in [*bpe.encode_ordinary(text), tokenizer.end_of_text]
    ]
    assert np.frombuffer(stream, tokenizer.dtype).tolist() == expected


def test_sample_tokens_round_trip_through_shards(
    sample, sample_documents, bpe, tmp_path
):
    (shard,) = queries.training_shards(*sample, str(tmp_path)).collect()
    content = (tmp_path / shard.file).read_bytes()
    assert (len(content), hashlib.sha256(content).hexdigest()) == (
        shard.n_bytes,
        shard.sha256,
    )
    expected = [bpe.encode_ordinary(document["text"]) for document in sample_documents]
    assert read_stored_documents(str(tmp_path)) == expected
    with pytest.raises(FileExistsError):
        queries.training_shards(*sample, str(tmp_path))


def test_edge_case_rows_are_written_without_truncation(spark, tokenizer, bpe, tmp_path):
    texts = [*EDGE_CASE_TEXTS * 2, generate_text(1, 100_000), " " * 1_200_000 + "end"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *range(len(texts) - 1)]), "slot", "tokens"
    )
    shard_dir = f"{tmp_path}/100% of run #1"
    write_training_shards(docs, f"file://{shard_dir}", tokenizer, shard_sequences=100)
    assert bpe.decode_batch(read_stored_documents(shard_dir)) == [
        text or "" for text in texts
    ]


@pytest.mark.parametrize(
    "folder, location",
    [
        ("/data/a b", "/data/a b"),
        ("file:/data/a b", "/data/a b"),
        ("s3a://corpus/run 1", "s3://corpus/run%201"),
        ("hdfs://names.example:8020/shards", "hdfs://names.example:8020/shards"),
    ],
)
def test_converts_spark_paths_to_arrow_locations(folder, location):
    assert to_arrow_location(folder) == location


def test_shards_do_not_depend_on_partitioning_and_reads_can_resume(
    spark, tokenizer, tmp_path
):
    texts = [generate_text(n % 40, 30) for n in range(120)]
    ids = [n % 7 or None for n in range(120)]
    no_coalesce_session = isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    layout = {"key": 5, "sequence_length": 16, "shard_sequences": 20}

    def write_shards(docs, name, waves):
        index = write_training_shards(
            docs, f"{tmp_path}/{name}", tokenizer, waves=waves, **layout
        )
        return sorted(index.collect())

    index = write_shards(
        documents(spark, texts, ids).coalesce(1), "one folder", waves=1
    )
    assert index == write_shards(
        documents(no_coalesce_session, texts, ids).repartition(7), "other", waves=3
    )
    assert len(index) > 20 and {row.n_bytes for row in index[:-1]} == {20 * 16 * 2}
    all_sequences = np.vstack(list(read_sequences(f"{tmp_path}/one folder")))
    for slot in (1, 20, 33, len(all_sequences) - 1, len(all_sequences)):
        remaining = [
            row
            for batch in read_sequences(f"{tmp_path}/other", slot, 7)
            for row in batch
        ]
        assert np.array_equal(np.reshape(remaining, (-1, 16)), all_sequences[slot:])


def test_empty_input_writes_manifest_and_no_shards(spark, tokenizer, tmp_path):
    assert (
        write_training_shards(documents(spark, []), str(tmp_path), tokenizer).collect()
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
