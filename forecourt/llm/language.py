"""Language identification using a string kernel and kernel ridge regression.

The blended spectrum presence-bits kernel (Ionescu et al., 2014) is the cosine-normalised count of
character n-grams, of all lengths up to `MAX_NGRAM_LENGTH`, shared by two lowercased texts. The
Nyström approximation compares each text with only a few landmark texts. One one-vs-rest
regression is fitted per language, with all normal equations aggregated in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    isnotnull,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from forecourt.llm.batches import (
    to_code_points,
    slice_by_size,
    sum_over_batches,
    with_arrow_columns,
)
from forecourt.llm.columns import column, pack_rows, text_or_empty, unpack_rows
from forecourt.operators.skew import join_lookup
from forecourt.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# N-gram hash width in bits. Bounds the number of features per text, and hence the model size.
_GRAM_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXT_BATCH_SIZE = 32
_NGRAM_BATCH_SIZE = 8192
_SLICE_BYTES = 1 << 19
_SHARPNESS = 10
# A text is treated as bilingual if its top two scores sum to at least this value.
_BILINGUAL_THRESHOLD = 0.9


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """Return sorted distinct hashes. Several times faster than `np.unique` for a single text."""
    sorted_hashes = np.sort(hashes, axis=None)
    is_first = np.ones(len(sorted_hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    return sorted_hashes.compress(is_first)


def _hash_ngrams(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Yield batches of per-text n-gram hashes, one row per n-gram length, including duplicates."""
    padded = pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    for batch_start in range(0, len(texts), _TEXT_BATCH_SIZE):
        code_points, offsets = to_code_points(
            padded[batch_start : batch_start + _TEXT_BATCH_SIZE]
        )
        hashes = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
        np.multiply(code_points, _HASH_MULTIPLIER, out=hashes[0])
        for shorter, longer in pairwise(hashes):
            np.right_shift(shorter[:-1], 15, out=longer[1:])
            longer[1:] ^= shorter[:-1]
            # At the start of a text, longer n-grams duplicate shorter ones and add no features.
            longer[offsets[:-1]] = 0
            longer += code_points
            longer *= _HASH_MULTIPLIER
        hashes >>= 32 - _GRAM_BITS
        yield [hashes[:, start:end] for start, end in pairwise(offsets.tolist())]


def _distinct_ngrams(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct n-gram hashes of each text."""
    return [_distinct(hashes) for batch in _hash_ngrams(texts) for hashes in batch]


def _iter_presence_vectors(texts: pa.Array, grams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of L2-normalised n-gram presence vectors, projected onto `grams`.

    Duplicate n-grams set the same element, so only out-of-vocabulary n-grams need sorting to be
    counted. The output buffer is reused: each batch overwrites the previous one.
    """
    oov_index = len(grams)
    column_by_hash = np.full(1 << _GRAM_BITS, oov_index, np.int32)
    column_by_hash[grams] = np.arange(len(grams))
    matrix = np.empty((min(len(texts), _TEXT_BATCH_SIZE), oov_index + 1), np.float32)
    for batch in _hash_ngrams(texts):
        for row, hashes in zip(matrix, batch):
            # Deduplicate the hashes of very long texts first to bound the size of the index array.
            ngrams = (
                _distinct(hashes)
                if hashes.size > len(column_by_hash)
                else hashes.ravel()
            )
            indices = column_by_hash.take(ngrams)
            row.fill(0)
            row[indices.astype(np.intp)] = 1
            presence = row[:oov_index]
            oov_ngrams = _distinct(ngrams.compress(indices == oov_index))
            presence *= np.power(presence @ presence + len(oov_ngrams), -0.5)
        yield matrix[: len(batch), :oov_index]


class Landmarks:
    """N-gram vocabulary and bit-packed presence matrix of the landmark texts."""

    def __init__(self, ngram_sets: list[np.ndarray]):
        self.grams = np.unique(np.concatenate(ngram_sets))
        self._scales = np.array([len(ngrams) ** -0.5 for ngrams in ngram_sets])
        presence = np.column_stack(
            [np.isin(self.grams, ngrams) for ngrams in ngram_sets]
        )
        self._has = np.packbits(presence, axis=1)

    def __len__(self) -> int:
        return len(self._scales)

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(self.grams), _NGRAM_BATCH_SIZE):
            rows = slice(start, start + _NGRAM_BATCH_SIZE)
            yield rows, np.unpackbits(self._has[rows], axis=1, count=len(self)).astype(
                np.float32
            )

    def own_kernel(self) -> np.ndarray:
        return sum(block.T @ block for _, block in self._blocks()) * np.outer(
            self._scales, self._scales
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `texts` and the landmarks."""
        overlaps = [
            sum(
                presence[:, ngram_slice] @ block
                for ngram_slice, block in self._blocks()
            )
            for presence in _iter_presence_vectors(texts, self.grams)
        ]
        return np.vstack(overlaps) * self._scales

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Return weights for `grams` such that presence @ weights equals kernel @ coefficients."""
        scaled = coefficients * self._scales[:, None]
        return np.vstack([block @ scaled for _, block in self._blocks()]).astype(
            np.float32
        )


def _sample_training_texts(docs: DataFrame, per_language: int) -> DataFrame:
    """Sample up to `per_language` distinct texts per label, with a `rank` in hash order.

    Most texts are filtered out before the shuffle, so a frequent language shuffles no more data
    than a rare one.
    """
    sample_key = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    labelled = docs.filter(isnotnull("label") & col("text").rlike(r"\p{L}"))
    labelled = labelled.select("label", "text", sample_key.alias("draw"))
    label_counts = labelled.groupBy("label").agg(
        approx_count_distinct("draw").alias("texts")
    )
    candidates = join_lookup(labelled, label_counts, ["label"], "inner").filter(
        col("draw") * col("texts") <= 1.5 * per_language + 50
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    ranked = candidates.dropDuplicates(["label", "draw", "text"]).withColumn(
        "rank", rank
    )
    return materialize(
        ranked.filter(col("rank") <= per_language).drop("draw", "texts"), "sample"
    )


def _distinct_ngrams_arrow(texts: pa.Array) -> list[pa.Array]:
    return [pa.array(_distinct_ngrams(texts), pa.list_(pa.int32()))]


def _predict(
    languages: list[str], grams: np.ndarray, weights: np.ndarray, texts: pa.Array
) -> list[np.ndarray]:
    """Return each text's top language and score, followed by its second-best language and score."""
    labels = np.array([*languages, UNDETERMINED, UNDETERMINED])
    scores = np.zeros((len(texts), 2))
    if languages:
        outputs = np.vstack(
            [presence @ weights for presence in _iter_presence_vectors(texts, grams)]
        )
        odds = np.exp(_SHARPNESS * outputs.astype(np.float64))
        scores = np.hstack([odds / (odds.sum(axis=1, keepdims=True) + 1), scores])
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    top_two = np.argsort(-scores, axis=1, kind="stable")[:, :2]
    best, second = np.where(has_letter, top_two.T, len(languages))
    rows = np.arange(len(texts))
    return [labels[best], scores[rows, best], labels[second], scores[rows, second]]


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest classifier with the landmarks folded into one `weights` column per language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_column: str = "lang",
        text_column: str = "text",
        per_language: int = 1000,
        landmarks: int = 256,
        ridge: float = 0.01,
    ) -> LanguageModel:
        """Fit the model on up to `per_language` distinct texts per language, sampled by hash.

        Rows with a null label or no letters are excluded. Landmarks are selected round-robin across
        languages, and `landmarks` should be several times the number of languages.
        """
        label = column(label_column).cast("string")
        text = text_or_empty(text_column)
        sample = _sample_training_texts(
            pack_rows(docs, label=label, text=text), per_language
        )
        label_rows = sample.filter("rank = 1").select("label").take(landmarks + 1)
        languages = sorted(row.label for row in label_rows)
        if len(languages) > landmarks:
            raise ValueError(f"there are more languages than the {landmarks} landmarks")
        if not languages:
            return cls([], np.zeros(0, int), np.zeros((0, 0), np.float32))

        landmarks_df = (
            sample.filter(col("rank") <= landmarks)
            .orderBy("rank", "label")
            .limit(landmarks)
        )
        ngrams_df = with_arrow_columns(
            landmarks_df, _distinct_ngrams_arrow, ["text"], "grams array<int>"
        )
        basis = Landmarks(
            list(ngrams_df.select("grams").toArrow().column(0).to_numpy())
        )
        size = len(basis)

        def compute_normal_equations(texts: pa.Array, labels: pa.Array) -> np.ndarray:
            kernel = np.vstack(
                [
                    basis.kernel(texts[chunk])
                    for chunk in slice_by_size(texts, _SLICE_BYTES)
                ]
            )
            targets = np.eye(len(languages))[
                pc.index_in(labels, pa.array(languages)).to_numpy()
            ]
            return kernel.T @ np.hstack([kernel, targets])

        examples = sample.select("text", "label")
        sums = sum_over_batches(
            examples, compute_normal_equations, size * (size + len(languages))
        ).reshape(size, -1)
        penalty = ridge * (basis.own_kernel() + 1e-4 * np.eye(size))
        coefficients = np.linalg.solve(sums[:, :size] + penalty, sums[:, size:])
        return cls(languages, basis.grams, basis.fold(coefficients))

    def _predicted(self, docs: DataFrame, text_column: str) -> DataFrame:
        packed = pack_rows(docs, text=text_or_empty(text_column))
        predict_batch = partial(_predict, self.languages, self.grams, self.weights)
        schema = "lang_pred string, score double, second string, second_score double"
        return with_arrow_columns(packed, predict_batch, ["text"], schema, _SLICE_BYTES)

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `lang_pred` and `score` to each row, based only on that row's full text.

        The score is a softmax over the languages plus a "none" class whose logit is 0. Ties go to
        the language that sorts first. Texts without letters, including null and empty ones, are
        `UNDETERMINED` with score 0, as are all texts if the model has no languages. Duplicate rows
        get identical predictions, empty input gives empty output, and existing columns with the
        same name as an output column are overwritten.
        """
        return unpack_rows(self._predicted(docs, text_column), "lang_pred", "score")

    def accept(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        wanted: list[str] | None = None,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to rows in a `wanted` language (default: any) that score at least `min_score`.

        Rows are returned unchanged. A bilingual text in two wanted languages uses the sum of both
        scores. A model with no languages cannot score texts, so it drops only those without letters.
        """
        if not self.languages:
            return docs.filter(text_or_empty(text_column).rlike(r"\p{L}"))
        wanted = self.languages if wanted is None else wanted
        combined_score = col("score") + col("second_score")
        is_bilingual = col("second").isin(wanted) & (
            combined_score >= _BILINGUAL_THRESHOLD
        )
        is_confident = (
            when(is_bilingual, combined_score).otherwise(col("score")) >= min_score
        )
        predictions = self._predicted(docs, text_column)
        return unpack_rows(
            predictions.filter(col("lang_pred").isin(wanted) & is_confident)
        )
