"""Predict make and model from an ad's title using a decision list (Yarowsky, 1994).

Each unigram and bigram (a `cue`) maps to the label it most often occurs with, and a text is
classified by its most reliable cue. Keeping one rule per cue makes prediction a simple lookup,
regardless of the number of labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from forecourt.cars import MODEL, get_latest_ads
from forecourt.functions.text import words
from forecourt.learning.evaluation import (
    select_evaluation_ads,
    is_held_out,
    write_report,
)
from forecourt.operators.dedup import keep_first
from forecourt.operators.skew import join_long_tail
from forecourt.operators.standardize import with_pushdown_barrier
from forecourt.scratch import (
    SizedTable,
    materialize,
    write_and_measure,
    scratch_path,
    scratch_scope,
)
from forecourt.sources.tables import read_table, write_measured, write_table

_PRIOR_ROWS = 5


def _explode_cues(rows: DataFrame, text: str) -> DataFrame:
    """Explode each text into one row per `cue`. Every text, even null, gets an empty fallback cue."""
    tokens = concat(array(lit("")), words(coalesce(text, lit(""))))
    bigram = concat("_word", lit(" "), get("_words", col("_at") + 1))
    return (
        with_pushdown_barrier(rows, "_words", tokens)
        .select("*", posexplode("_words").alias("_at", "_word"))
        .select(*rows.drop(text).columns, explode(array("_word", bigram)).alias("cue"))
        .dropna(subset="cue")
    )


def learn_rules(rows: DataFrame, text: str, labels: Sequence[str]) -> DataFrame:
    """Learn the `predicted_` labels and `reliability` per `cue`, smoothed to penalize rare cues."""
    most_frequent = F.max(struct("count", *labels))
    return (
        _explode_cues(rows.select(text, *labels), text)
        .groupBy("cue", *labels)
        .count()
        .groupBy("cue")
        .agg(
            *(most_frequent[name].alias(f"predicted_{name}") for name in labels),
            (most_frequent["count"] / (F.sum("count") + _PRIOR_ROWS)).alias(
                "reliability"
            ),
        )
    )


def _rank_rules(rules: DataFrame | SizedTable) -> SizedTable:
    """Add a `_rank` that orders the rules by descending reliability, then by cue."""
    rules_df = (
        rules.frame if isinstance(rules, SizedTable) else materialize(rules, "rules")
    )
    sorted_rules = rules_df.orderBy(desc_nulls_last("reliability"), "cue")
    return write_and_measure(
        sorted_rules.withColumn("_rank", monotonically_increasing_id())
    )


def apply_rules(
    rows: DataFrame, key: str, text: str, rules: DataFrame | SizedTable
) -> DataFrame:
    """Replace each row's text column with the columns of its most reliable matching rule.

    Cues far outnumber the input rows, so they are never sorted: each task aggregates the minimum
    rank per row, and the rule with that rank is joined back afterwards.
    """
    ranked_rules = _rank_rules(rules)
    cue_ranks = write_and_measure(ranked_rules.frame.select("cue", "_rank"))
    best_ranks = (
        join_long_tail(_explode_cues(rows, text), cue_ranks, ["cue"])
        .groupBy(*rows.drop(text).columns)
        .agg(F.min("_rank").alias("_rank"))
    )
    best_ranks = materialize(
        keep_first(best_ranks, [key], [asc_nulls_last("_rank")]), "best"
    )
    return (
        join_long_tail(best_ranks, ranked_rules, ["_rank"])
        .drop("_rank")
        .fillna("", ["cue"])
    )


def model_from_title(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict make and model for every current ad that has a title.

    Writes the `rules`, the `predictions` and a `report` of held-out accuracy to `output_dir`.
    """
    path = output_dir or scratch_path(spark, "titles")
    raw_ads = read_table(spark, data_dir, "raw_ads")
    with scratch_scope(spark):
        ads = materialize(
            get_latest_ads(raw_ads, raw_ads.columns)
            .dropna(subset="title_chunk")
            .select("unique_id", *MODEL, "title_chunk", is_held_out().alias("held_out"))
        )
        training_ads = ads.filter(~col("held_out")).dropna(subset=MODEL)
        rules = write_measured(
            learn_rules(training_ads, "title_chunk", MODEL), f"{path}/rules"
        )
        predictions = write_table(
            apply_rules(ads, "unique_id", "title_chunk", rules), f"{path}/predictions"
        )
        is_correct = array(*MODEL) == array("predicted_make", "predicted_model")
        write_report(
            select_evaluation_ads(predictions, ads, lit(1)),
            f"{path}/report",
            accuracy=avg(is_correct.cast("int")),
        )
    return predictions.select(
        "unique_id", "held_out", "predicted_make", "predicted_model"
    )
