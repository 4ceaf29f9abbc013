"""Queries that run the operators on a directory of corpus tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from forecourt.llm import merge_dropout
from forecourt.llm.decontamination import Decontaminator
from forecourt.llm.html_extraction import extract_main_text
from forecourt.llm.identifiers import IDENTIFIERS
from forecourt.llm.language import LanguageModel
from forecourt.llm.measurements import with_measurements
from forecourt.llm.quality_model import QualityModel
from forecourt.llm.quality_rules import BASE_POLICY, QualityResultsTable
from forecourt.llm.sanitisation import Sanitiser
from forecourt.llm.simhash import SimHashDeduplicator
from forecourt.llm.tables import read_corpus
from forecourt.llm.token_counts import (
    UnigramCounter,
    aggregate_token_counts,
    with_token_counts,
)
from forecourt.llm.training_order import ByteTokenizer, write_training_shards
from forecourt.llm.vocabulary import SentencePieceVocabulary, read_byte_ranks
from forecourt.operators.skew import join_lookup
from forecourt.scratch import materialize, scratch_path


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Folds are deterministic and exclude null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its near duplicates."""
    components_df = SimHashDeduplicator().components(_read_documents(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII locations in each document for auditing, without exposing the values.

    `spans` lists every masked span as kind:start:end. `base_sha256` is the hash of that list,
    excluding secrets and terms flagged only by corpus statistics.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    kinds = [detector.kind for detector in IDENTIFIERS]
    sanitised_df = Sanitiser().sanitise(_read_documents(spark, data_dir))
    return sanitised_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("term")).cast("long").alias("n_terms"),
        sha2(coalesce("text", lit("")), 256).alias("sanitised_sha256"),
        size(filter_spans("secret")).cast("long").alias("n_secret"),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality results table and return each document's outcome and failed rules."""
    results = QualityResultsTable.record(_read_documents(spark, data_dir), output_dir)
    return results.verdicts().select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~results.keeps(BASE_POLICY)).alias("base_failed"),
        "kept",
        "policy_version",
        "failures",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much more data each quality policy version would keep with each rule removed."""
    return QualityResultsTable.record(_read_documents(spark, data_dir)).ablations()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    decontaminator = Decontaminator(read_corpus(spark, data_dir, "benchmark"))
    item_ids = array_join(sort_array(col("items").cast("array<string>")), ",")
    return decontaminator.report(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages_df = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(pages_df).select(
        "page_id", "url", "text", n_chars, "consensus_path"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count tokens per document using a unigram model over a SentencePiece vocabulary."""
    counter = UnigramCounter.of(SentencePieceVocabulary.read(model_file))
    return with_token_counts(_read_documents(spark, data_dir), counter).drop("text")


def token_budget(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Roll up token counts by language and source, with a corpus total, to plan a data mixture."""
    counter = UnigramCounter.of(SentencePieceVocabulary.read(model_file))
    counts_df = with_token_counts(
        _read_documents(spark, data_dir, "lang", "source"), counter
    )
    return aggregate_token_counts(counts_df, ["lang", "source"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the `lang` labels, holding out a third, and predict every document's language."""
    docs_df = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = LanguageModel.fit(docs_df.filter("NOT held_out"))
    return model.predict(docs_df).select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Train on the quality labels, holding out a quarter, and score every document."""
    measurements_df = with_measurements(_read_documents(spark, data_dir)).drop("text")
    measurements_df = materialize(measurements_df, "measurements").withColumn(
        "held_out", _in_fold(2, 4)
    )
    labels_df = (
        read_corpus(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    )
    train_df = join_lookup(
        measurements_df.filter("NOT held_out"), labels_df, ["doc_id"], "inner"
    )
    model = QualityModel.fit(train_df)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return model.score(measurements_df).select("doc_id", "held_out", "score", predicted)


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: int = 0,
    ranks_file: str | None = None,
) -> DataFrame:
    """Write all documents as binary shards of token ids in training order, and list the shards."""
    folder = output_dir or scratch_path(spark, "shards")
    tokenizer = ByteTokenizer(read_byte_ranks(ranks_file))
    return write_training_shards(
        _read_documents(spark, data_dir), folder, tokenizer, key
    )


def piece_encodings(
    spark: SparkSession,
    data_dir: str,
    dropout: float = 0.1,
    seed: int = 0,
    model_file: str | None = None,
) -> DataFrame:
    """Encode each document as SentencePiece ids with merge dropout, and check the round trip."""
    codec = merge_dropout.PieceCodec(SentencePieceVocabulary.read(model_file), dropout)
    encoded_df = merge_dropout.encode(_read_documents(spark, data_dir), codec, seed)
    return encoded_df.select("doc_id", "n_tokens", "lossless", "token_ids")
