"""Text statistics for the quality rules and the quality model, computed in a single pass.

Words are delimited by ASCII whitespace. Lines are split on line feeds, and blank lines are not
counted. All counts are zero for null or empty text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forecourt.llm.batches import (
    lengths_to_offsets,
    sum_segments,
    to_utf8_bytes,
    with_arrow_columns,
)
from forecourt.llm.columns import pack_rows, text_or_empty, unpack_rows

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_digits": "digits 0 to 9",
    "n_lines": "lines",
    "n_dup_lines": "lines equal to an earlier one",
    "n_closed_lines": "lines that end like a sentence",
    "n_repeat_words": "words in three-word windows that occur twice or more",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the commonest word",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words of several characters in capitals",
    "n_abusive_words": "occurrences of listed abusive words",
}

# Default list of common English insults. Replace it with one suited to the corpus's languages.
ABUSIVE_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "disgusting",
    "dumb",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

_SYMBOL_MASK = np.isin(np.arange(256), list(b"#*$%&|<>"))
_DIGIT_MASK = np.isin(np.arange(256), list(b"0123456789"))
_SENTENCE_ENDS = list(".!?\"'…»”。！？")


def _dictionary_encode(
    segments: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode non-blank segments and return (parent row indices, codes, dictionary)."""
    flattened = segments.flatten()
    is_non_blank = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(flattened)), 0)
    encoded = flattened.filter(is_non_blank).dictionary_encode()
    row_indices = pc.list_parent_indices(segments).filter(is_non_blank).to_numpy()
    return row_indices, encoded.indices.to_numpy(), encoded.dictionary


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a zero-based integer code to each distinct (`first`, `second`) pair."""
    return pd.factorize(first << 32 | second)[0]


def _in_repeated_windows(row_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return a mask of words in repeated trigrams. Word codes must not be shared across texts."""
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    trigrams = _factorize_pairs(
        _factorize_pairs(codes[starts], codes[starts + 1]), codes[starts + 2]
    )
    repeated = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(codes), bool)
    mask[repeated] = mask[repeated + 1] = mask[repeated + 2] = True
    return mask


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    row_indices, codes, vocabulary = _dictionary_encode(
        pc.ascii_split_whitespace(texts)
    )
    n_words = np.bincount(row_indices, minlength=len(texts))
    offsets = lengths_to_offsets(n_words)
    row_word_codes = _factorize_pairs(row_indices, codes)
    is_first = np.diff(np.maximum.accumulate(row_word_codes), prepend=-1) > 0
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, row_indices[is_first], np.bincount(row_word_codes))
    lengths = pc.utf8_length(vocabulary)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return sum_segments(word_values.to_numpy(zero_copy_only=False)[codes], offsets)

    return {
        "n_words": n_words,
        "word_chars": sum_per_text(lengths),
        "n_repeat_words": sum_segments(
            _in_repeated_windows(row_indices, row_word_codes), offsets
        ),
        "n_distinct_words": sum_segments(is_first, offsets),
        "n_top_word": top_word_counts,
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1))
        ),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    row_indices, codes, lines = _dictionary_encode(pc.split_pattern(texts, "\n"))
    count = partial(np.bincount, minlength=len(texts))
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1)
    ends_sentence = pc.is_in(last_chars, pa.array(_SENTENCE_ENDS)).to_numpy(
        zero_copy_only=False
    )
    return {
        "n_lines": count(row_indices),
        "n_dup_lines": count(
            row_indices[pd.Index(_factorize_pairs(row_indices, codes)).duplicated()]
        ),
        "n_closed_lines": count(row_indices[ends_sentence[codes]]),
    }


def _compute_measurements(texts: pa.Array, abusive: str) -> list[np.ndarray]:
    utf8_bytes, offsets = to_utf8_bytes(texts)
    counts = _word_counts(texts) | _line_counts(texts)
    counts["n_symbols"] = sum_segments(_SYMBOL_MASK[utf8_bytes], offsets)
    counts["n_digits"] = sum_segments(_DIGIT_MASK[utf8_bytes], offsets)
    counts["n_abusive_words"] = pc.count_substring_regex(texts, abusive).to_numpy()
    return [counts[name].astype(np.int64) for name in MEASUREMENTS]


def with_measurements(
    docs: DataFrame,
    text_column: str = "text",
    abusive_words: Sequence[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Add one column per entry in `MEASUREMENTS`.

    Abusive words are matched case-insensitively, with an optional plural "s".
    """
    alternatives = "|".join(map(re.escape, abusive_words))
    measure = partial(
        _compute_measurements,
        abusive=rf"(?i)\b(?:{alternatives})s?\b" if alternatives else r"[^\s\S]",
    )
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    packed = pack_rows(docs, text=text_or_empty(text_column))
    return unpack_rows(
        with_arrow_columns(packed, measure, ["text"], schema), *MEASUREMENTS
    )
