"""Corpus preprocessing pipeline, from raw documents to token ids.

Near-duplicates are removed before PII is masked, so that copies do not skew corpus term
statistics. Each stage reads the full output of the previous stage and writes its result to
Parquet, so losing an executor requires recomputing at most part of one stage.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Every stage processes texts of any length without truncation, drops all columns outside the
`documents` schema regardless of name, and returns an empty table for empty input.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from forecourt.llm import merge_dropout
from forecourt.llm.decontamination import Decontaminator
from forecourt.llm.language import LanguageModel
from forecourt.llm.sanitisation import Sanitiser
from forecourt.llm.simhash import SimHashDeduplicator
from forecourt.llm.tables import DOCUMENT_COLUMNS, read_corpus
from forecourt.llm.vocabulary import SentencePieceVocabulary
from forecourt.scratch import scratch_path, scratch_scope
from forecourt.session import build_session
from forecourt.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages or contain no letters.

    This includes null and empty texts. Rows without a language label are classified like any
    other, and duplicate rows are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return LanguageModel.fit(docs).accept(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts without words form one group."""
    return SimHashDeduplicator(shingle_words=3, max_distance=3).keep_one(
        docs.select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words fall within benchmark passages.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    decontaminator = Decontaminator(read_corpus(spark, sf_dir, "benchmark"))
    return decontaminator.remove_documents(docs.select(*DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute `n_chars`. Rows without PII, including null texts, are unchanged."""
    sanitised = Sanitiser().sanitise(docs.select(*DOCUMENT_COLUMNS))
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return sanitised.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids (none for null or empty text) and a flag for whether they decode."""
    codec = merge_dropout.PieceCodec(SentencePieceVocabulary.read())
    return merge_dropout.encode(docs.select(*DOCUMENT_COLUMNS), codec)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to a subdirectory of `output_dir`."""
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
