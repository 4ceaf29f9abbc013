"""Document quality rules, with results stored as a failure bitmask.

Texts are scanned once. The results table stores their measurements and sets one bit per failed
rule. A policy is a pair of bitmasks, so evaluating another policy or running a rule ablation does
not require rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from forecourt.llm.columns import column
from forecourt.llm.measurements import ABUSIVE_WORDS, MEASUREMENTS, with_measurements
from forecourt.scratch import materialize
from forecourt.sources.tables import write_table

# Failure condition for each rule, as a SQL predicate over the measurements. Most thresholds follow
# Rae et al. (2021) and Penedo et al. (2024). Bit positions are assigned in this order.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letter_words": "100 * n_letter_words < 80 * n_words",
    "shouting": "100 * n_upper_words > 40 * n_words",
    "abusive": "n_abusive_words >= 2 AND 1000 * n_abusive_words > n_words",
    "dominant_word": "100 * n_top_word > 20 * n_words",
    "many_digits": "100 * n_digits > 15 * word_chars",
    "open_lines": "100 * n_closed_lines < 12 * n_lines",
    "many_words": "n_words > 100000",
}

FAILURES_COLUMN = "failures"


@dataclass(frozen=True)
class QualityPolicy:
    """Policy that keeps documents failing no `fatal` rule and at most `tolerated` `minor` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def without(self, rule: str) -> QualityPolicy:
        fatal, minor = (
            tuple(r for r in rules if r != rule) for rules in (self.fatal, self.minor)
        )
        return replace(self, fatal=fatal, minor=minor)


BASE_POLICY = QualityPolicy(1, ("few_words", "repeated_phrases"))
WELL_FORMED_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.fatal,
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "few_letter_words",
    ),
)
CURRENT_POLICY = QualityPolicy(
    3,
    fatal=(*WELL_FORMED_POLICY.fatal, "shouting", "abusive"),
    minor=("dominant_word", "many_digits", "open_lines", "many_words"),
)
POLICIES = (BASE_POLICY, WELL_FORMED_POLICY, CURRENT_POLICY)


@dataclass(frozen=True)
class QualityResultsTable:
    """Persisted table of document keys, measurements and the `failures` bitmask.

    Rule names are stored in that column's metadata, so the table stays readable when the rules
    change. A policy that references a rule missing from the table raises `ValueError`.
    """

    entries: DataFrame

    @classmethod
    def record(
        cls,
        docs_df: DataFrame,
        path: str | None = None,
        keys: Sequence[str] = ("doc_id",),
        text_column: str = "text",
        rules: dict[str, str] = RULES,
        abusive_words: Sequence[str] = ABUSIVE_WORDS,
    ) -> QualityResultsTable:
        """Evaluate every rule once and write the results to `path` or a scratch directory.

        Every input row produces a result, including duplicates and rows with null keys. A null or
        empty text has no words and fails only `few_words`. A rule passes if the value is exactly
        at the threshold or the predicate evaluates to null. Long texts are not truncated. Columns
        other than the keys and the text are ignored, regardless of name. Empty input produces an
        empty table.
        """
        if len(rules) > 63:
            raise ValueError("a ledger holds at most 63 rules")
        bits = (
            when(expr(sql), 1 << bit).otherwise(0)
            for bit, sql in enumerate(rules.values())
        )
        failures = sum(bits, lit(0).cast("long")).alias(
            FAILURES_COLUMN, metadata={"rules": [*rules]}
        )
        measurements_df = with_measurements(docs_df, text_column, abusive_words)
        results_df = measurements_df.select(*map(column, keys), *MEASUREMENTS, failures)
        return cls(
            write_table(results_df, path) if path else materialize(results_df, "ledger")
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> QualityResultsTable:
        return cls(spark.read.parquet(path))

    @property
    def rules(self) -> list[str]:
        return self.entries.schema[FAILURES_COLUMN].metadata["rules"]

    def failed(self, rules: Sequence[str]) -> Column:
        """Count how many of `rules` each row fails."""
        if unknown := set(rules) - set(self.rules):
            raise ValueError(f"the ledger has no bits for {sorted(unknown)}")
        mask = sum(1 << self.rules.index(rule) for rule in set(rules))
        return bit_count(col(FAILURES_COLUMN).bitwiseAND(mask))

    def keeps(self, policy: QualityPolicy) -> Column:
        return (self.failed(policy.fatal) == 0) & (
            self.failed(policy.minor) <= policy.tolerated
        )

    def verdicts(self, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
        """Apply `policy`, adding the `kept`, `policy_version` and `failed_rules` columns."""
        failed_names = array(
            *(when(self.failed([rule]) > 0, rule) for rule in self.rules)
        )
        return self.entries.withColumns(
            {
                "kept": self.keeps(policy),
                "policy_version": lit(policy.version),
                "failed_rules": array_compact(failed_names),
            }
        )

    def _patterns(self) -> DataFrame:
        """Pre-aggregate document and word counts by failure bitmask for the reports."""
        counts = count("*").alias("documents"), F.sum("n_words").alias("words")
        return self.entries.groupBy(FAILURES_COLUMN).agg(*counts)

    def ablations(self, policies: Sequence[QualityPolicy] = POLICIES) -> DataFrame:
        """Per policy and rule, count failing documents and those recovered by dropping the rule."""
        cases = [
            struct(
                lit(policy.version).alias("policy_version"),
                lit(rule).alias("rule"),
                self.failed([rule]).alias("fails"),
                self.keeps(policy).cast("int").alias("kept"),
                self.keeps(policy.without(rule)).cast("int").alias("kept_without"),
            )
            for policy in policies
            for rule in (*policy.fatal, *policy.minor)
        ]
        recovered = col("kept_without") - col("kept")
        return (
            self._patterns()
            .select("documents", "words", inline(array(*cases)))
            .groupBy("policy_version", "rule")
            .agg(
                F.sum(col("documents") * col("kept")).alias("kept_documents"),
                F.sum(col("documents") * col("fails")).alias("failing_documents"),
                F.sum(col("documents") * recovered).alias("returning_documents"),
                F.sum(col("words") * recovered).alias("returning_words"),
            )
        )

    def changes(self, before: QualityPolicy, after: QualityPolicy) -> DataFrame:
        """Count documents and words for each combination of outcomes under two policies."""
        outcomes = self.keeps(before).alias("kept_before"), self.keeps(after).alias(
            "kept_after"
        )
        counts = (F.sum(name).alias(name) for name in ("documents", "words"))
        return self._patterns().groupBy(*outcomes).agg(*counts)
