"""SentencePiece BPE encoding with seeded merge dropout (Provilkov et al., 2020), and decoding.

A priority queue holds every adjacent symbol pair that forms a vocabulary piece, ordered by highest
score and then leftmost position. A popped candidate is permanently dropped if the hash of its
document key, position and piece falls below the dropout rate. Segmentation therefore varies by
seed but is deterministic across task retries and partitionings. Without dropout, the token ids
match SentencePiece's.
"""

from __future__ import annotations

import heapq
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, size, when, xxhash64

from forecourt.llm.batches import (
    to_code_points,
    lengths_to_offsets,
    sum_segments,
    with_arrow_columns,
)
from forecourt.llm.columns import (
    ROW_COLUMN,
    column,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from forecourt.llm.mixing import splitmix64
from forecourt.llm.vocabulary import SentencePieceVocabulary

# Runs up to this length use the vectorised merge; longer runs are merged one by one with a heap.
_MIN_VECTORIZED_BATCH = 64
_UNKNOWN, _MERGED = -1, -2
_NO_CANDIDATE = 1 << 62
_POSITION_MASK = (1 << 32) - 1
_SLICE_BYTES = 1 << 19


def _pack_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack two integers into one key. If either is `_UNKNOWN`, it is negative and lookups miss."""
    return left << 32 | right


class PieceCodec:
    """Encodes and decodes Arrow arrays using the vocabulary of a BPE model."""

    def __init__(self, vocabulary: SentencePieceVocabulary, dropout: float = 0.1):
        if not 0 <= dropout <= 1:
            raise ValueError("the dropout rate lies between 0 and 1")
        ids = vocabulary.ids
        self._prefix = vocabulary.prefix
        self._skip_below = round(dropout * 2**32)
        self._byte_ids = np.array(vocabulary.byte_ids)
        self._surfaces = pa.array([*vocabulary.surfaces, "\ufffd".encode()])

        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(char_ids) + 2, _UNKNOWN)
        self._character_ids[list(char_ids)] = list(char_ids.values())
        adjacent = {
            (a, b) for piece in ids for a, b in pairwise(piece) if a in ids and b in ids
        }
        self._adjacent = pd.Index(
            [_pack_pair(ids[a], ids[b]) for a, b in adjacent], dtype=np.int64
        )

        merges = {
            _pack_pair(ids[piece[:split]], ids[piece[split:]]): piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        # A missing pair has index -1, which selects the sentinel at the end of both lookup tables.
        self._results = np.array([*merges.values(), _UNKNOWN])
        ranks = np.unique(np.negative(vocabulary.scores), return_inverse=True)[1]
        self._priorities = np.append(ranks << 32, _NO_CANDIDATE)

    def _is_taken(
        self, keys: np.ndarray | int, merged_ids: np.ndarray | int
    ) -> np.ndarray | bool:
        return splitmix64(keys, merged_ids) >> 32 >= self._skip_below

    def _merge_side_by_side(
        self, symbols: np.ndarray, keys: np.ndarray, runs: np.ndarray
    ) -> None:
        """Merge all runs in place, popping one candidate per run at each step until none remain."""
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[runs] = True
        next_pos = np.arange(1, len(symbols) + 2)
        prev_pos = next_pos - 2
        merged_ids = np.full(len(next_pos), _UNKNOWN)
        queue = np.full(len(next_pos), _NO_CANDIDATE)

        def enqueue(left: np.ndarray, right: np.ndarray) -> None:
            piece_ids = self._results[
                self._pairs.get_indexer(_pack_pair(symbols[left], symbols[right]))
            ]
            merged_ids[left], queue[left] = (
                piece_ids,
                self._priorities[piece_ids] | left,
            )

        pair_starts = np.flatnonzero(~is_boundary[1:-1])
        enqueue(pair_starts, pair_starts + 1)
        while len(runs):
            best = np.minimum.reduceat(queue, runs.ravel())[::2]
            pending = np.flatnonzero(best < _NO_CANDIDATE)
            runs, left = runs.take(pending, axis=0), best[pending] & _POSITION_MASK
            queue[left] = _NO_CANDIDATE
            left = left[self._is_taken(keys[left], merged_ids[left].view(np.uint64))]
            right = next_pos[left]
            successor = next_pos[right]
            symbols[left], symbols[right], queue[right] = (
                merged_ids[left],
                _MERGED,
                _NO_CANDIDATE,
            )
            next_pos[left], prev_pos[successor] = successor, left
            changed = np.concatenate(
                [prev_pos[left[~is_boundary[left]]], left[~is_boundary[successor]]]
            )
            enqueue(changed, next_pos[changed])

    def _merge_by_heap(self, symbols: list[int], keys: np.ndarray) -> list[int]:
        """Merge one run using a heap, skipping stale entries that no longer match `merged_ids`."""
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        merged_ids, queue = [_UNKNOWN] * len(symbols), []

        def enqueue(left: int) -> None:
            pair = (
                _pack_pair(symbols[left], symbols[next_pos[left]])
                if next_pos[left] < len(symbols)
                else -1
            )
            merged_ids[left] = _UNKNOWN
            if pair in self._pairs:
                merged_ids[left] = piece_id = self._results.item(
                    self._pairs.get_loc(pair)
                )
                heapq.heappush(
                    queue, _pack_pair(self._priorities.item(piece_id) | left, piece_id)
                )

        for position in range(len(symbols)):
            enqueue(position)
        while queue:
            candidate = heapq.heappop(queue)
            left, merged_id = (
                candidate >> 32 & _POSITION_MASK,
                candidate & _POSITION_MASK,
            )
            if merged_ids[left] == merged_id and self._is_taken(
                keys.item(left), merged_id
            ):
                right = next_pos[left]
                symbols[left], symbols[right], merged_ids[right] = (
                    merged_id,
                    _MERGED,
                    _UNKNOWN,
                )
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                enqueue(left)
                if left:
                    enqueue(prev_pos[left])
        return symbols

    def encode(self, texts: pa.Array, keys: pa.Array) -> pa.ListArray:
        """Encode texts as token ids.

        Out-of-vocabulary characters, including a literal whitespace marker, use byte fallback.
        """
        code_points, offsets = to_code_points(texts)
        if self._prefix:
            is_non_empty = np.diff(offsets) > 0
            code_points = np.insert(
                code_points, offsets[:-1][is_non_empty], ord(self._prefix)
            )
            offsets = offsets + lengths_to_offsets(is_non_empty)
        lengths = np.diff(offsets)
        positions = np.arange(len(code_points)) - offsets[:-1].repeat(lengths)
        keys = splitmix64(
            keys.to_numpy().view(np.uint64).repeat(lengths), positions.view(np.uint64)
        )
        symbols = self._character_ids.take(code_points, mode="clip")

        # Characters that are never adjacent in a piece cannot merge, so the runs are independent.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._adjacent.get_indexer(_pack_pair(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.column_stack([boundaries[:-1], boundaries[1:]])
        sizes = np.diff(boundaries)
        self._merge_side_by_side(
            symbols, keys, runs[(sizes > 1) & (sizes <= _MIN_VECTORIZED_BATCH)]
        )
        for start, end in runs[sizes > _MIN_VECTORIZED_BATCH]:
            symbols[start:end] = self._merge_by_heap(
                symbols[start:end].tolist(), keys[start:end]
            )

        oov_chars = code_points[symbols == _UNKNOWN]
        token_counts = (symbols != _MERGED).astype(np.int64)
        token_counts[symbols == _UNKNOWN] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_chars, "right"
        )
        ids = symbols.astype(np.int32).repeat(token_counts)
        fallback_bytes = oov_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == _UNKNOWN] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sum_segments(token_counts, offsets)), ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(_UNKNOWN).to_numpy().view(np.uint32)
        surfaces = self._surfaces.take(np.minimum(ids, len(self._surfaces) - 1))
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
        without_prefix = pc.binary_replace_slice(texts, 0, len(self._prefix), b"")
        return pc.if_else(pc.starts_with(texts, self._prefix), without_prefix, texts)


def _encode_and_check_roundtrip(
    codec: PieceCodec, texts: pa.Array, keys: pa.Array
) -> list[pa.Array]:
    ids = codec.encode(texts, keys)
    return [ids, pc.equal(codec.decode(ids), texts.cast(pa.binary()))]


def encode(
    docs: DataFrame,
    codec: PieceCodec,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless` (whether the ids decode back to the text).

    Use the epoch as `seed`. Null and empty texts produce no tokens. Identical texts get the same
    segmentation if their document ids are equal or both null, and are otherwise segmented
    independently. Texts and words are never truncated, empty input gives empty output, and existing
    columns with the same name as an output column are overwritten.
    """
    key = xxhash64(lit(seed).cast("long"), column(id_column))
    packed = pack_rows(docs, text=text_or_empty(text_column), key=key)
    schema = "token_ids array<int>, lossless boolean"
    encode_batch = partial(_encode_and_check_roundtrip, codec)
    encoded = with_arrow_columns(
        packed, encode_batch, ["text", "key"], schema, _SLICE_BYTES
    )
    return unpack_rows(
        encoded, "token_ids", "lossless", n_tokens=size("token_ids").cast("long")
    )


def decode(
    df: DataFrame,
    codec: PieceCodec,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode `ids_column` into `text_column`. A null id array gives null text.

    Control tokens produce no text. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    packed = pack_rows(df, ids=column(ids_column).try_cast("array<int>"))
    decoded = with_arrow_columns(
        packed, lambda ids: [codec.decode(ids)], ["ids"], "spelled binary"
    )
    text = when(isnotnull(col(ROW_COLUMN)[ids_column]), text_or_empty("spelled"))
    return unpack_rows(decoded, **{text_column: text})
