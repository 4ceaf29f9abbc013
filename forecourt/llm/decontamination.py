"""Benchmark decontamination using only built-in Spark functions.

The benchmark's word windows (n-grams) are broadcast as a hash set. Corpus windows are looked up
map-side, each match is verified word for word, and only the matches are shuffled.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. A benchmark
item shorter than the window size forms a single window. Null and empty texts have no words, so they
never match. An item with a null id still produces matches but is not listed. Each corpus row is
evaluated independently on its full text, even if the row is a duplicate or its id is null or not
unique. An empty corpus yields an empty result, and an empty benchmark yields no matches. Input
columns with the same name as an output are replaced, and all others are preserved.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm import spans
from forecourt.llm.columns import (
    ROW_COLUMN,
    column,
    let,
    lower_ascii,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from forecourt.llm.removal import without
from forecourt.operators.skew import join_lookup
from forecourt.scratch import SizedTable, materialize, write_and_measure

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_DOCUMENT_KEY = ["id", "text_hash"]
# Nearly every common word starts some window, but a prefix of this length is selective.
_PREFIX_WORDS = 3


def _words(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(_WORD_PATTERN), 0)


def _window_words() -> Column:
    return F.slice("words", col("start") + 1, col("width"))


def _prefix_hash(width_column: str) -> Column:
    """Hash a window's leading words. Words beyond its width are null, which the hash ignores."""
    words = (
        when(col(width_column) > offset, get("words", col("start") + offset))
        for offset in range(_PREFIX_WORDS)
    )
    return xxhash64(*words)


@dataclass(frozen=True)
class Decontaminator:
    """Finds and removes the passages that documents share with the items of a `benchmark`.

    A document is contaminated if such passages cover at least `percent` percent of its words. Each
    broadcast holds at most about `broadcast_bytes` of windows; a larger benchmark is split into
    hash buckets, and the corpus is scanned once per bucket.
    """

    benchmark: DataFrame
    window: int = 13
    percent: int = 5
    broadcast_bytes: int = 128 << 20
    id_column: str = "doc_id"
    text_column: str = "text"

    def _benchmark_windows(self) -> SizedTable:
        """Return each distinct benchmark window with the `items` that contain it."""
        items = self.benchmark.select(
            "item_id", _words(text_or_empty("text")).alias("words")
        )
        windows = (
            items.filter(size("words") > 0)
            .withColumn("width", least(size("words"), lit(self.window)))
            .withColumn(
                "start", explode(sequence(lit(0), size("words") - col("width")))
            )
        )
        grouped = windows.groupBy(
            xxhash64(get("words", "start")).alias("first_word"),
            _prefix_hash("width").alias("opening"),
            "width",
            xxhash64(_window_words()).alias("phrase_hash"),
            array_join(_window_words(), " ").alias("phrase"),
        )
        return write_and_measure(
            grouped.agg(sort_array(collect_set("item_id")).alias("items"))
        )

    def _scan(self, packed_df: DataFrame, windows: DataFrame) -> DataFrame:
        """Find the verified occurrences of `windows` in the documents.

        Each position is matched on its first word, then on its prefix, and only then on the full
        window, for each window width that has that prefix.
        """
        # An inner explode would make Spark tokenize each text again to check that it has words.
        positions = packed_df.select(
            *_DOCUMENT_KEY, _words(col("text")).alias("words")
        ).select("*", posexplode_outer("words").alias("start", "word"))
        prefix_width = least("width", lit(_PREFIX_WORDS)).alias("opening_width")
        first_words = windows.select("first_word", prefix_width).distinct()
        prefixes = windows.select("opening", "width").distinct()
        phrases = windows.select("phrase_hash", "phrase", "items")
        # An equality would become a join key, so the string would be built for every window.
        is_exact_match = array_join(_window_words(), " ").between(
            col("phrase"), col("phrase")
        )
        return (
            positions.join(
                broadcast(first_words), xxhash64("word") == col("first_word")
            )
            .join(broadcast(prefixes), _prefix_hash("opening_width") == col("opening"))
            .filter(col("start") + col("width") <= size("words"))
            .join(broadcast(phrases), xxhash64(_window_words()) == col("phrase_hash"))
            .filter(is_exact_match)
            .withColumn("n_words", size("words").cast("long"))
            .select(*_DOCUMENT_KEY, "n_words", "start", "width", "items")
        )

    def _findings(self, packed_df: DataFrame) -> DataFrame:
        """Return one row per matched document. Arrays are bounded by text length and item count."""
        windows = self._benchmark_windows()
        num_buckets = max(1, math.ceil(windows.bytes / self.broadcast_bytes))
        scans = [
            self._scan(
                packed_df,
                windows.frame.filter(pmod("phrase_hash", lit(num_buckets)) == bucket),
            )
            for bucket in range(num_buckets)
        ]
        matches = (
            scans[0]
            if num_buckets == 1
            else reduce(DataFrame.union, map(materialize, scans))
        )
        span = struct("start", (col("start") + col("width")).alias("end"))
        doc_matches = matches.groupBy(*_DOCUMENT_KEY, "n_words").agg(
            sort_array(collect_set(span)).alias("windows"),
            sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
        )
        return (
            doc_matches.withColumn("n_hit", spans.covered_length(col("windows")))
            .withColumn(
                "contaminated", 100 * col("n_hit") >= self.percent * col("n_words")
            )
            .drop("n_words")
        )

    def _pack(self, docs: DataFrame) -> DataFrame:
        text = text_or_empty(self.text_column)
        return pack_rows(
            docs, id=column(self.id_column), text=text, text_hash=xxhash64(text)
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, `n_hit` (matched words), `items` (sorted matched ids) and `contaminated`."""
        packed_df = self._pack(docs)
        findings = self._findings(packed_df).drop("windows")
        counted_df = packed_df.withColumn(
            "n_words", regexp_count("text", lit(_WORD_PATTERN)).cast("long")
        )
        return unpack_rows(
            join_lookup(
                counted_df.drop("text"), findings, _DOCUMENT_KEY, null_safe=True
            ),
            "n_words",
            n_hit=coalesce("n_hit", lit(0)),
            items=coalesce("items", array()),
            contaminated=coalesce("contaminated", lit(False)),
        )

    def remove_documents(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated documents and return the rest unchanged."""
        packed_df = self._pack(docs)
        contaminated = (
            self._findings(packed_df).filter("contaminated").select(*_DOCUMENT_KEY)
        )
        return unpack_rows(
            without(
                packed_df.drop("text"), write_and_measure(contaminated), _DOCUMENT_KEY
            )
        )

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Return all documents with every benchmark window occurrence removed from their text."""
        packed_df = self._pack(docs)
        findings = self._findings(packed_df).select(*_DOCUMENT_KEY, "windows")
        text = col(ROW_COLUMN)[self.text_column]

        def to_code_point_spans(word_spans: Column) -> Column:
            return transform(
                "windows",
                lambda window: struct(
                    word_spans[window["start"]]["start"].alias("start"),
                    word_spans[window["end"] - 1]["end"].alias("end"),
                ),
            )

        matched_spans = when(
            isnotnull("windows"),
            let(spans.find_matches(text, _WORD_PATTERN), to_code_point_spans),
        )
        cleaned_text = let(
            matched_spans,
            lambda matches: spans.replace_spans(text, matches, lambda *_: lit("")),
        )
        joined_df = join_lookup(
            packed_df.drop("text"), findings, _DOCUMENT_KEY, null_safe=True
        )
        return unpack_rows(joined_df, **{self.text_column: cleaned_text})
