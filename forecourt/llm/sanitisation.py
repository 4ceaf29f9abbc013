"""Information-theoretic PII sanitisation using only built-in Spark functions.

Masking an address is not enough if its context still identifies the owner. Following Sánchez
and Batet (2016), a term t discloses a protected entity c when their pointwise mutual information
(PMI), log P(c | t) / P(c), reaches a given fraction of the entity's information content, -log P(c).
Both are estimated over the whole corpus: P(c) is the fraction of documents that mention c, and
P(c | t) is the fraction of documents containing t that mention c anywhere, smoothed towards P(c).
A disclosing term is generalised to its longest non-disclosing prefix, or removed if there is none.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    log,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from forecourt.llm import spans
from forecourt.llm.columns import ROW_COLUMN, let, pack_rows, unpack_rows
from forecourt.llm.identifiers import DETECTORS, Detector, find_mentions
from forecourt.llm.removal import (
    left_join_with_bitmap,
    deduplicate_with_bitmap,
    prefilter_by_keys,
)
from forecourt.operators.skew import (
    fits_broadcast,
    join_lookup,
    materialize_if_shuffled,
)
from forecourt.operators.standardize import with_pushdown_barrier
from forecourt.scratch import SizedTable, materialize, write_and_measure

REMOVED = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]"


def _fold_case(text: Column) -> Column:
    """Lowercase `text` and normalise Greek final sigma, whose lowercasing depends on context."""
    return replace(lower(text), lit("ς"), lit("σ"))


def _distinct_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(_fold_case(text), lit(_TERM_PATTERN), 0))


def _blank_mentions(text: Column) -> Column:
    return spans.replace_spans(text, col("mentions"), lambda _, n: repeat(lit(" "), n))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _extract_entities(pii_df: DataFrame) -> DataFrame:
    """Return one row per text and `entity`, with the entity's document frequency as `with_entity`.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one
    representative is kept. This avoids pairing every address in a long list with every name in it.
    """
    mentions_df = pii_df.select("text_id", explode("entities").alias("entity"))
    representatives_df = (
        mentions_df.groupBy("entity")
        .agg(count("*").alias("with_entity"), bit_xor("text_id").alias("texts"))
        .groupBy("with_entity", "texts")
        .agg(F.min("entity").alias("entity"))
    )
    return join_lookup(
        mentions_df, representatives_df.drop("texts"), ["entity"], "inner"
    )


def _measure_subset(parent: SizedTable, subset_df: DataFrame) -> SizedTable:
    """Size a subset of `parent`, which may be small enough to broadcast even if `parent` is not."""
    return (
        parent.reduced_to(subset_df)
        if fits_broadcast(parent)
        else write_and_measure(subset_df)
    )


def _prefiltered_join(df: DataFrame, lookup: SizedTable, key: str) -> DataFrame:
    """Run a highly selective inner join, dropping most unmatched rows before any shuffle."""
    if not fits_broadcast(lookup):
        df = materialize(prefilter_by_keys(df, lookup, [key]), "suspects")
    return join_lookup(df, lookup, [key], "inner")


@dataclass(frozen=True)
class Sanitiser:
    """Masks entities found by `detectors`, along with the terms that disclose them.

    `disclosure` is the fraction of an entity's information content that a term must reveal to be
    masked, regardless of their positions in a document. Every term-entity pair is evaluated,
    however rare, with `smoothing` as a pseudo-count of uninformative documents containing the term.
    Duplicate texts count as one document so that they do not inflate the evidence. `prefixes`
    lists the prefix lengths a term can be generalised to.

    A term can disclose an entity even where that entity is not mentioned, so every document is
    searched. However, every word trivially co-occurs once with the entities in its own text.
    Documents without mentions therefore use a leave-one-out estimate that discounts one
    co-occurrence. Set `everywhere` to mask the same terms in all documents instead.
    """

    detectors: Sequence[Detector] = DETECTORS
    disclosure: float = 0.9
    smoothing: float = 0.5
    prefixes: Sequence[int] = (3, 1)
    everywhere: bool = False
    text_column: str = "text"

    def _marked(self, texts_df: DataFrame) -> DataFrame:
        """Add the detected `mentions` and `rest`, the text with those mentions blanked out."""
        mentions_df = with_pushdown_barrier(
            texts_df, "mentions", find_mentions(col("text"), self.detectors)
        )
        return mentions_df.withColumn("rest", _blank_mentions(col("text")))

    def _unexposed(self, texts_df: DataFrame) -> DataFrame:
        """Return texts with no mentions, with `rest` set to the unchanged text."""
        return (
            self._marked(texts_df)
            .filter(size("mentions") == 0)
            .withColumn("rest", col("text"))
        )

    def _forms(self, terms: Column) -> Column:
        """Return the forms of `terms`: the terms themselves and their distinct prefix wildcards."""

        def to_wildcards(terms: Column, length: int) -> Column:
            longer = F.filter(terms, lambda term: F.length(term) > length)
            prefixes = array_distinct(
                transform(longer, lambda term: left(term, lit(length)))
            )
            return transform(prefixes, lambda prefix: concat(prefix, lit("*")))

        return let(
            terms,
            lambda arr: concat(
                arr, *(to_wildcards(arr, n) for n in set(self.prefixes))
            ),
        )

    def _forms_in(self, texts_df: DataFrame, *keep_columns: str) -> DataFrame:
        """Explode each text into one row per `form` found outside its mentions."""
        forms = self._forms(_distinct_terms(col("rest")))
        return texts_df.select(*keep_columns, explode(forms).alias("form"))

    def _discloses(
        self, pair_count: Column, entity_count: Column, total: int, left_out: int = 0
    ) -> Column:
        """Check whether a form discloses an entity when `pair_count` of `total` texts have both."""
        prior = entity_count / total
        form_count = col("with_form") - left_out
        posterior = (pair_count - left_out + self.smoothing * prior) / (
            form_count + self.smoothing
        )
        pmi = log(posterior / prior)
        return (pmi > 1e-9) & (pmi >= -self.disclosure * log(prior) - 1e-9)

    def _possible(self, counts_df: DataFrame, total: int) -> SizedTable:
        """Keep forms whose document frequency, `with_form`, is low enough to disclose an entity.

        A pair's co-occurrence count is bounded by the entity's document frequency. If a form is
        too common to disclose its most frequent co-occurring entity, which appears in `most`
        texts, it cannot disclose any entity.
        """
        return write_and_measure(
            counts_df.filter(self._discloses(col("most"), col("most"), total))
        )

    def _source_counts(
        self, pii_df: DataFrame, entities: SizedTable, total: int
    ) -> SizedTable:
        """Count forms in the texts with mentions, pruning those that are already too common."""
        shared_df = entities.frame.filter(col("with_entity") > 1)
        max_counts = _measure_subset(
            entities,
            shared_df.groupBy("text_id").agg(F.max("with_entity").alias("most")),
        )
        joined_df = left_join_with_bitmap(pii_df, max_counts, ["text_id"]).fillna(
            1, ["most"]
        )
        counts = count("*").alias("with_form"), F.max("most").alias("most")
        return self._possible(
            self._forms_in(joined_df, "most").groupBy("form").agg(*counts), total
        )

    def _form_counts(
        self, texts_df: DataFrame, candidates: SizedTable, total: int
    ) -> SizedTable:
        """Add counts from texts without mentions to the candidate forms, then prune again.

        Other forms are filtered out first to avoid shuffling the whole corpus vocabulary. The
        filter is approximate if `candidates` is too large to broadcast.
        """
        forms_df = self._forms_in(self._unexposed(texts_df))
        if fits_broadcast(candidates):
            forms_df = join_lookup(forms_df, candidates, ["form"], "semi")
        else:
            forms_df = prefilter_by_keys(forms_df, candidates, ["form"])
        counts_df = candidates.frame.join(
            forms_df.groupBy("form").count().hint("merge"), "form", "left"
        )
        form_count = col("with_form") + coalesce("count", lit(0))
        return self._possible(
            counts_df.select("form", form_count.alias("with_form"), "most"), total
        )

    def _disclosing_forms(
        self, texts_df: DataFrame, pii_texts: SizedTable
    ) -> DataFrame:
        """Find the terms and prefix wildcards that reach the disclosure threshold for any entity.

        `unaided` flags forms that also disclose an entity in documents without mentions.
        """
        if not pii_texts.rows:
            return self._forms_in(pii_texts.frame).withColumn("unaided", lit(False))
        text_counts = write_and_measure(texts_df.groupBy("text_id").count())
        duplicate_ids = write_and_measure(
            text_counts.frame.filter(col("count") > 1).select("text_id")
        )
        total = text_counts.rows
        entity_count = col("with_entity")
        text_entities_df = pii_texts.frame.select("text_id", "entities").dropDuplicates(
            ["text_id"]
        )
        entities = write_and_measure(_extract_entities(text_entities_df))

        pii_df = deduplicate_with_bitmap(
            pii_texts.frame.select("text_id", "rest"), duplicate_ids, ["text_id"]
        )
        candidates = self._source_counts(pii_df, entities, total)
        form_counts = self._form_counts(
            deduplicate_with_bitmap(texts_df, duplicate_ids, ["text_id"]),
            candidates,
            total,
        )
        rare_forms_df = _prefiltered_join(
            self._forms_in(pii_df, "text_id"), form_counts, "form"
        ).drop("most")

        discloses = partial(self._discloses, total=total)
        pair_count = col("count")
        left_out = 0 if self.everywhere else 1
        occurs_without_entity = col("with_form") > pair_count
        discloses_alone = when(
            occurs_without_entity,
            discloses(pair_count, entity_count, left_out=left_out),
        )
        return (
            join_lookup(
                materialize(rare_forms_df, "forms"), entities, ["text_id"], "inner"
            )
            .filter(discloses(least("with_form", entity_count), entity_count))
            .groupBy("entity", "form", "with_entity", "with_form")
            .count()
            .filter(discloses(pair_count, entity_count))
            .groupBy("form")
            .agg(bool_or(discloses_alone.otherwise(False)).alias("unaided"))
        )

    def _replacements(self, disclosing_forms_df: DataFrame) -> DataFrame:
        """Map each disclosing `term` to a `replacement`: its longest safe prefix, or `REMOVED`."""
        disclosing = write_and_measure(disclosing_forms_df)
        is_wildcard = col("form").endswith("*")
        wildcards = disclosing.frame.filter(is_wildcard).select(
            "form", lit(True).alias("discloses")
        )
        wildcards = _measure_subset(disclosing, wildcards)
        terms_df = disclosing.frame.filter(~is_wildcard).selectExpr(
            "form AS term", "unaided"
        )
        terms_df = terms_df.withColumn("replacement", lit(REMOVED))
        for length in sorted(set(self.prefixes)):
            form = concat(left("term", lit(length)), lit("*"))
            joined_df = join_lookup(
                terms_df.withColumn("form", form), wildcards, ["form"]
            )
            is_safe = (F.length("term") > length) & isnull("discloses")
            replacement = when(is_safe, col("form")).otherwise(col("replacement"))
            terms_df = joined_df.select(
                "term", "unaided", replacement.alias("replacement")
            )
            terms_df = materialize_if_shuffled(terms_df, wildcards)
        return terms_df

    def _terms_to_mask(
        self, pii_texts: SizedTable, no_mentions_df: DataFrame, replacements: SizedTable
    ) -> DataFrame:
        """Collect the `terms` to replace, with their token positions, for each text `digest`.

        Positions come from splitting the text at every non-term character. Texts without mentions
        are the majority, and are searched only for the few terms flagged `unaided`.
        """

        def find_matches(texts_df: DataFrame, lookup: SizedTable) -> DataFrame:
            tokens = posexplode(split("rest", _SEPARATOR_PATTERN)).alias(
                "number", "term"
            )
            tokens_df = texts_df.select("digest", tokens).filter(col("term") != "")
            return _prefiltered_join(
                with_pushdown_barrier(tokens_df, "term", _fold_case(col("term"))),
                lookup,
                "term",
            )

        standalone_terms = _measure_subset(
            replacements, replacements.frame.filter("unaided")
        )
        matches_df = find_matches(pii_texts.frame, replacements).union(
            find_matches(no_mentions_df, standalone_terms)
        )
        terms = sort_array(collect_set(struct("number", "replacement"))).alias("terms")
        return matches_df.groupBy("digest").agg(terms)

    def _term_spans(self, tokens: Column) -> Column:
        """Convert token positions in `terms` to character spans using a running sum of lengths."""

        def get_offset_delta(term: Column, index: Column) -> Column:
            first = coalesce(get("terms", index - 1)["number"] + 1, lit(0))
            positions = sequence(first, term["number"])
            return aggregate(
                positions, lit(0), lambda total, n: total + F.length(tokens[n]) + 1
            )

        def build_span(term: Column, next_start: Column) -> Column:
            return struct(
                (next_start - 1 - F.length(tokens[term["number"]])).alias("start"),
                lit(len(self.detectors)).alias("rank"),
                (next_start - 1).alias("end"),
                lit("term").alias("kind"),
                term["replacement"].alias("replacement"),
            )

        deltas = transform("terms", get_offset_delta)
        return zip_with(
            "terms", let(deltas, lambda n: spans.running(n, operator.add)), build_span
        )

    def _with_spans(self, mentions_df: DataFrame) -> DataFrame:
        """Add a sorted `spans` column covering both `mentions` and `terms`."""
        term_spans = when(
            isnotnull("terms"), let(split("rest", _SEPARATOR_PATTERN), self._term_spans)
        )
        tags = array(
            *(lit(f"[{detector.kind.upper()}]") for detector in self.detectors)
        )
        mention_spans = transform(
            "mentions",
            lambda span: span.dropFields("entity").withField(
                "replacement", tags[span["rank"]]
            ),
        )
        sorted_spans = sort_array(concat(mention_spans, coalesce(term_spans, array())))
        fields = ("kind", "start", "end", "replacement")
        output_spans = transform(
            sorted_spans, lambda span: struct(*(span[f].alias(f) for f in fields))
        )
        return with_pushdown_barrier(mentions_df, "spans", output_spans)

    def sanitise(self, docs_df: DataFrame) -> DataFrame:
        """Mask PII in the text column and add `spans`, the replaced ranges of the original text.

        Each span has `kind`, `start`, `end` (code point offsets, end exclusive) and `replacement`.
        Spans are sorted by start, then by detector. Overlapping spans from different detectors are
        masked together. Texts without spans, including null and empty texts, are unchanged.

        Returns one row per input row, so empty input produces an empty result. Document ids are
        ignored, and identical texts count as one document. Long texts are not truncated. The
        disclosure threshold is inclusive. An existing `spans` column is overwritten, and all other
        columns are preserved.
        """
        original = col(ROW_COLUMN)[self.text_column].cast("string")
        text = coalesce(make_valid_utf8(original), lit(""))
        packed_df = pack_rows(docs_df).withColumn("digest", _digest(text))
        texts_df = packed_df.select(text.alias("text"), xxhash64(text).alias("text_id"))

        hashed_df = texts_df.withColumn("digest", _digest(col("text")))
        entities = array_distinct("mentions.entity").alias("entities")
        pii_texts = self._marked(hashed_df).filter(size("mentions") > 0)
        pii_texts = write_and_measure(
            pii_texts.select("text_id", "digest", entities, "rest")
        )
        replacements = write_and_measure(
            self._replacements(self._disclosing_forms(texts_df, pii_texts))
        )
        terms = write_and_measure(
            self._terms_to_mask(pii_texts, self._unexposed(hashed_df), replacements)
        )

        joined_df = left_join_with_bitmap(packed_df, terms, ["digest"]).withColumn(
            "text", text
        )
        masked = spans.replace_spans(
            col("text"), col("spans"), lambda span, _: span["replacement"]
        )
        updated_columns = {
            self.text_column: when(size("spans") > 0, masked).otherwise(original)
        }
        return unpack_rows(
            self._with_spans(self._marked(joined_df)), "spans", **updated_columns
        )
