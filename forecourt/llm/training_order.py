"""Write a corpus as binary shards that are already in training order.

Documents are sorted by id, terminated with an end-of-text token and concatenated into one stream,
which is split into fixed-length sequences. A keyed Feistel permutation assigns each sequence a
slot, and each range of slots becomes a shard. The output depends on the documents and the key, but
not on partitioning, the cluster or task retries.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from forecourt import files
from forecourt.llm.batches import configure_arrow_batch_size, slice_by_size
from forecourt.llm.columns import column, text_or_empty
from forecourt.llm.shard_files import MANIFEST_FILENAME, Manifest, published, shard_name
from forecourt.scratch import materialize
from forecourt.session import configured, shuffle_partitions

# Pre-tokenization pattern for GPT-2-style byte-level BPE, with the most common case first.
SPLIT_PATTERN = (
    r""" ?\p{L}++|'(?:[sdmt]|ll|ve|re)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s"""
)

_MAX_WHITESPACE_RUN = 100_000
_SPACE_RUN = re.compile(rf"(\s{{1,{_MAX_WHITESPACE_RUN}}})")
_RUN_BYTES = 1 << 16
_SHARD_INDEX_SCHEMA = "shard long, file string, first_slot long, n_sequences long, n_bytes long, sha256 string"
_SPARK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


@dataclass(frozen=True)
class ByteTokenizer:
    """Byte-level BPE tokenizer. End-of-text is the first id after `ranks`; no text encodes to it.

    The split pattern backtracks over whitespace, so whitespace runs longer than 100,000 characters
    are encoded in segments of that length.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> str:
        return "<u2" if self.end_of_text < 1 << 16 else "<u4"

    def runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize one sorted partition into token runs with partition-relative `start` offsets."""
        bpe = tiktoken.Encoding(
            "shards",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        eot = np.array([self.end_of_text], np.uint32)
        dtype = self.dtype
        start = 0

        def encode(text: str) -> list[np.ndarray]:
            space_runs = (
                _SPACE_RUN.finditer(text) if len(text) > _MAX_WHITESPACE_RUN else ()
            )
            split_points = [
                run.end() for run in space_runs if len(run[0]) == _MAX_WHITESPACE_RUN
            ]
            segments = (
                text[a:b] for a, b in zip([0, *split_points], [*split_points, None])
            )
            return [
                *(
                    bpe.encode_to_numpy(segment, disallowed_special=())
                    for segment in segments
                ),
                eot,
            ]

        for partition_ids, texts in (batch.columns for batch in batches):
            rows = []
            for row_slice in slice_by_size(texts, _RUN_BYTES):
                ids = np.concatenate(
                    [ids for t in texts[row_slice].to_pylist() for ids in encode(t)]
                )
                rows.append(
                    (
                        partition_ids[0].as_py(),
                        start,
                        len(ids),
                        ids.astype(dtype).tobytes(),
                    )
                )
                start += len(ids)
            yield pa.record_batch(
                list(zip(*rows)), ["part", "start", "length", "tokens"]
            )


def _assign_slots(
    manifest: Manifest, shards: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split token runs at sequence boundaries and keep the chunks whose slots fall in `shards`."""
    length = manifest.sequence_length
    stride = manifest.stride
    schema = pa.schema({"slot": pa.int64(), "start": pa.int64(), "tokens": pa.binary()})
    for batch in batches:
        sequence_ids, chunks = [], []
        for start, tokens in zip(*(values.to_pylist() for values in batch.columns)):
            offsets = range(-(start % length) * (stride // length), len(tokens), stride)
            sequence_ids += range(start // length, start // length + len(offsets))
            chunks += [
                (start, tokens, slice(max(offset, 0), offset + stride))
                for offset in offsets
            ]
        slots = manifest.order.forward(sequence_ids).tolist()
        selected_chunks = [
            {"slot": slot, "start": start, "tokens": tokens[byte_slice]}
            for slot, (start, tokens, byte_slice) in zip(slots, chunks)
            if slot // manifest.shard_sequences in shards
        ]
        yield pa.RecordBatch.from_pylist(selected_chunks, schema)


def _write(
    manifest: Manifest, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted chunks into their shard files and yield one index row per shard."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for shard, shard_chunks in groupby(
        chunks, lambda chunk: chunk["slot"] // manifest.shard_sequences
    ):
        first_slot = shard * manifest.shard_sequences
        name = shard_name(shard)
        digest = hashlib.sha256()
        num_sequences = min(manifest.shard_sequences, manifest.sequences - first_slot)
        size = num_sequences * manifest.stride
        with published(folder, name) as file:
            for chunk in shard_chunks:
                file.write(chunk["tokens"])
                digest.update(chunk["tokens"])
            if file.tell() != size:
                raise RuntimeError(f"{name} got {file.tell()} bytes instead of {size}")
        index_row = (shard, name, first_slot, num_sequences, size, digest.hexdigest())
        column_names = [field.split()[0] for field in _SHARD_INDEX_SCHEMA.split(",")]
        yield pa.record_batch([[value] for value in index_row], column_names)


def _build_token_stream(
    texts: DataFrame, tokenizer: ByteTokenizer
) -> tuple[DataFrame, int]:
    """Tokenize once and return materialized runs with global `start` offsets, and the token count.

    Duplicate rows may span partitions because their relative order does not matter. Only one sum
    per partition is collected to the driver.
    """
    sort_keys = ["id", "text_hash", "origin"]
    sorted_texts = (
        texts.withColumns(
            {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id(), "text")
    )
    schema = "part long, start long, length long, tokens binary"
    runs = materialize(sorted_texts.mapInArrow(tokenizer.runs, schema), "tokens")
    lengths = dict(runs.groupBy("part").sum("length").collect())
    *offsets, total_tokens = accumulate(
        (lengths[part] for part in sorted(lengths)), initial=0
    )
    offsets = pa.table(
        [sorted(lengths), offsets], pa.schema({"part": "int64", "shift": "int64"})
    )
    joined = runs.join(broadcast(texts.sparkSession.createDataFrame(offsets)), "part")
    return (
        joined.select((col("start") + col("shift")).alias("start"), "tokens"),
        total_tokens,
    )


def _write_shard_batch(
    runs: DataFrame, manifest: Manifest, folder: str, shards: range
) -> DataFrame:
    """Write a range of whole shards per task. Slots are uniform, so no range sampling is needed."""
    num_tasks = min(len(shards), shuffle_partitions(runs.sparkSession))
    shard_offset = f"slot div {manifest.shard_sequences} - {shards.start}"
    chunks = (
        runs.mapInArrow(
            partial(_assign_slots, manifest, shards),
            "slot long, start long, tokens binary",
        )
        .repartitionById(
            num_tasks, expr(f"int(({shard_offset}) * {num_tasks} div {len(shards)})")
        )
        .sortWithinPartitions("slot", "start")
    )
    return materialize(
        chunks.mapInArrow(partial(_write, manifest, folder), _SHARD_INDEX_SCHEMA),
        "index",
    )


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: ByteTokenizer,
    key: int = 0,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    waves: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write shards and a manifest into `folder`, and return one row for each shard.

    Every row is written, including duplicates. Null ids sort first, and rows with the same id are
    ordered by text hash. A null or empty text becomes a single end-of-text token, and the last
    sequence is padded with that token. Empty input produces a manifest and no shards.

    Shards are written in up to `waves` batches. Each batch frees its shuffle files, so executor
    disks hold only one batch's tokens at a time. `folder` is a Spark-style path on a file system
    that Arrow can access from every executor. Raises `FileExistsError` if the folder already has a
    manifest; incomplete output is rewritten.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/{MANIFEST_FILENAME}"):
        raise FileExistsError(
            f"{folder} holds finished shards, which a trainer may be reading"
        )
    folder = files.qualify_path(spark, folder)
    configure_arrow_batch_size(spark)
    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )

    with configured(spark, _SPARK_SETTINGS):
        runs, total_tokens = _build_token_stream(texts, tokenizer)
        eot = tokenizer.end_of_text
        dtype = tokenizer.dtype
        manifest = Manifest(
            total_tokens, sequence_length, shard_sequences, dtype, eot, key
        )
        if padding := np.full(-total_tokens % sequence_length, eot, dtype).tobytes():
            runs = runs.union(
                spark.range(total_tokens, total_tokens + 1, 1, 1).select(
                    "id", lit(padding)
                )
            )

        shards_per_wave = max(
            -(-manifest.shards // waves), spark.sparkContext.defaultParallelism
        )
        index_dfs = [
            _write_shard_batch(
                runs, manifest, folder, range(start, start + shards_per_wave)
            )
            for start in range(0, max(manifest.shards, 1), shards_per_wave)
        ]
    manifest.write(folder)
    return reduce(DataFrame.union, index_dfs)
