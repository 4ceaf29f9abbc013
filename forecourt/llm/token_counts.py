"""Count tokens under a unigram model without segmenting any text twice.

Texts are split into pre-tokens, each a word with its leading spaces. The distinct pre-tokens in a
batch of a few megabytes are inserted into a trie. The forward score of a prefix does not depend on
what follows, so it is computed once per node. A pre-token's terminal node holds its token count,
and a document's count is the sum over its pre-tokens. No words are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, grouping_id, try_divide

from forecourt.llm.batches import sum_segments, to_utf8_bytes, with_arrow_columns
from forecourt.llm.columns import column, pack_rows, text_or_empty, unpack_rows
from forecourt.llm.vocabulary import SentencePieceVocabulary

# The trie is built level by level, which is only efficient while levels are wide. Longer pre-tokens
# rarely share nodes, so they are processed individually with the same recurrence.
_TRIE_DEPTH = 64
# Costs are packed as integer millinats * _TOKENS + token count, so the token count breaks ties.
_TOKENS = _TRIE_DEPTH + 1
_MILLINATS_PER_NAT = 1000
_BYTE_PENALTY = 10
_IMPOSSIBLE = 1 << 60
_SLICE_BYTES = 4 << 20


class UnigramCounter:
    """Counts the tokens in the most likely (Viterbi) segmentation, preferring fewer tokens on ties.

    Any byte can be a fallback token, with a much lower probability than any vocabulary piece.
    """

    def __init__(self, log_probabilities: Mapping[str, float], prefix: str = " "):
        self.prefix = prefix
        fallback_score = min(log_probabilities.values(), default=0) - _BYTE_PENALTY
        scores = {bytes([byte]): fallback_score for byte in range(256)}
        scores |= {piece.encode(): score for piece, score in log_probabilities.items()}
        # Every prefix of a piece is a state; prefixes that are not pieces have a cost of None.
        self._costs = dict.fromkeys(
            p[:end] for p in scores for end in range(1, len(p) + 1)
        )
        self._costs |= {
            piece: round(-_MILLINATS_PER_NAT * score) for piece, score in scores.items()
        }
        state_ids = {state: i for i, state in enumerate([*self._costs, b""])}
        self._start = state_ids[b""]
        self._steps = pd.Index(
            [state_ids[state[:-1]] << 8 | state[-1] for state in self._costs]
        )
        # A missing transition yields state -1, which indexes the trailing sentinel.
        state_costs = [*self._costs.values(), None]
        self._end_costs = np.array(
            [_IMPOSSIBLE if c is None else c * _TOKENS + 1 for c in state_costs]
        )

    @classmethod
    def of(cls, vocabulary: SentencePieceVocabulary) -> UnigramCounter:
        return cls(to_log_probabilities(vocabulary), vocabulary.prefix)

    def _count_in_trie(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Insert pre-tokens byte by byte and return the token count at each one's terminal node.

        Each node has an entry in `forward_costs` and a column of partial piece matches, one per
        row: `states` holds their states and `start_costs` the forward costs where they started.
        """
        counts = np.zeros(len(starts), np.int64)
        word_ids = np.arange(len(starts))
        nodes = np.zeros_like(word_ids)
        forward_costs = np.zeros(1, np.int64)
        states = start_costs = np.zeros((0, 1), np.int64)
        while len(word_ids):
            nodes, edges = pd.factorize(nodes << 8 | data[starts])
            parents = edges >> 8
            states = np.vstack([states[:, parents], np.full(len(edges), self._start)])
            start_costs = np.vstack([start_costs[:, parents], forward_costs[parents]])
            is_active = states >= 0
            states[is_active] = self._steps.get_indexer(
                (states << 8 | edges & 255)[is_active]
            )
            forward_costs = (start_costs + self._end_costs[states]).min(axis=0)
            active_rows = (states >= 0).any(axis=1)
            states = states[active_rows]
            start_costs = start_costs[active_rows]
            has_next = starts + 1 < ends[word_ids]
            counts[word_ids[~has_next]] = forward_costs[nodes[~has_next]] % _TOKENS
            word_ids = word_ids[has_next]
            nodes = nodes[has_next]
            starts = starts[has_next] + 1
        return counts

    def _count_alone(self, word: bytes) -> int:
        best_paths = {0: (0, 0)}
        for start in range(len(word)):
            prefix_cost, num_tokens = best_paths.pop(start)
            end = start + 1
            while end <= len(word) and (state := word[start:end]) in self._costs:
                if (cost := self._costs[state]) is not None:
                    path = (prefix_cost + cost, num_tokens + 1)
                    best_paths[end] = min(path, best_paths.get(end, path))
                end += 1
        return best_paths[len(word)][1]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and pre-token count of each text."""
        prefixed = pc.utf8_replace_slice(texts, 0, 0, self.prefix)
        data, offsets = to_utf8_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        encoded = pre_tokens.dictionary_encode()

        dict_data, dict_offsets = to_utf8_bytes(encoded.dictionary)
        is_short = np.diff(dict_offsets) <= _TRIE_DEPTH
        counts = np.zeros(len(is_short), np.int64)
        counts[is_short] = self._count_in_trie(
            dict_data, dict_offsets[:-1][is_short], dict_offsets[1:][is_short]
        )
        counts[~is_short] = list(
            map(self._count_alone, encoded.dictionary.filter(~is_short).to_pylist())
        )
        doc_offsets = np.searchsorted(boundaries, offsets)
        return sum_segments(counts[encoded.indices.to_numpy()], doc_offsets), np.diff(
            doc_offsets
        )


def to_log_probabilities(vocabulary: SentencePieceVocabulary) -> dict[str, float]:
    """Return unigram scores unchanged, or convert BPE ranks to log probabilities by Zipf's law."""
    scores = {
        piece: vocabulary.scores[piece_id] for piece, piece_id in vocabulary.ids.items()
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }


def with_token_counts(
    docs: DataFrame, counter: UnigramCounter, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens` and `n_pre_tokens` to every row; both are 0 for a null or empty text.

    Counts depend only on the row's own text, which is never truncated, so duplicate rows get equal
    counts. Empty input produces an empty result. Existing columns with these names are overwritten.
    """
    packed = pack_rows(docs, text=text_or_empty(text_column))
    schema = "n_tokens long, n_pre_tokens long"
    counts_df = with_arrow_columns(
        packed, counter.count, ["text"], schema, _SLICE_BYTES
    )
    return unpack_rows(counts_df, "n_tokens", "n_pre_tokens")


def aggregate_token_counts(
    counts_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Roll up document and token counts by `group_columns`; `level` 0 is the corpus total."""
    return counts_df.rollup(*map(column, group_columns)).agg(
        (len(group_columns) - bit_count(grouping_id())).alias("level"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
        try_divide(F.sum("n_tokens"), F.sum("n_pre_tokens")).alias(
            "tokens_per_pre_token"
        ),
    )
