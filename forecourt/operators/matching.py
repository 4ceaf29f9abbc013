"""Match saved searches to offers without a cross join.

An offer matches if it equals the search on every filter column and its `price` is at most
`max_price`; a null in the search is a wildcard. A price cap only excludes the most expensive
offers, so the cheapest offers for a filter combination serve every search with that combination,
regardless of its cap. These shortlists are built once and looked up with an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    struct,
)

from forecourt.operators.dedup import top_n_per_key
from forecourt.operators.skew import join_lookup, running_total
from forecourt.scratch import materialize


def _explode_filter_combinations(
    offers: DataFrame, filter_cols: Sequence[str]
) -> DataFrame:
    """Explode each offer into one row per filter combination it satisfies, including wildcards."""
    for name in filter_cols:
        value_and_wildcard = array_distinct(array(col(name), lit(None)))
        offers = offers.withColumn(name, explode(value_and_wildcard))
    return offers


def _build_shortlists(
    offers: DataFrame,
    filter_cols: Sequence[str],
    group_cols: Sequence[str],
    tie_break: str,
    limit: int,
) -> DataFrame:
    def keep_cheapest(df: DataFrame) -> DataFrame:
        order = [col("price"), col(tie_break)]
        return top_n_per_key(
            df, [*group_cols, *filter_cols], order, limit, "_place"
        ).drop("_place")

    return keep_cheapest(
        _explode_filter_combinations(keep_cheapest(offers), filter_cols)
    )


def _budget() -> Column:
    return coalesce("max_price", lit(float("inf")))


def _is_within_budget(price_col: str) -> Column:
    return col(price_col) <= _budget()


def find_cheapest_matches(
    searches: DataFrame,
    offers: DataFrame,
    filter_cols: Sequence[str],
    group_cols: Sequence[str],
    tie_break: str,
    limit: int,
) -> DataFrame:
    """Return the `limit` cheapest matching offers for each search and `group_cols` group."""
    shortlists = _build_shortlists(offers, filter_cols, group_cols, tie_break, limit)
    matches = join_lookup(searches, shortlists, filter_cols, "inner", null_safe=True)
    return matches.filter(_is_within_budget("price"))


def find_best_match(
    searches: DataFrame,
    offers: DataFrame,
    filter_cols: Sequence[str],
    group_cols: Sequence[str],
    tier: Column,
    tie_break: str,
) -> DataFrame:
    """Return the cheapest match in the highest matching `tier` for each search and group.

    Each shortlisted offer carries the minimum price of all higher tiers, so a filter is enough
    to select the best match and the large join output needs no further shuffle.
    """
    higher_tiers = (
        Window.partitionBy(*group_cols, *filter_cols)
        .orderBy(desc("_tier"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tiered = offers.withColumn("_tier", tier)
    shortlists = _build_shortlists(
        tiered, filter_cols, [*group_cols, "_tier"], tie_break, limit=1
    )
    shortlists = shortlists.withColumn("_upgrade", F.min("price").over(higher_tiers))
    return (
        join_lookup(searches, shortlists, filter_cols, "inner", null_safe=True)
        .filter(
            _is_within_budget("price")
            & (isnull("_upgrade") | ~_is_within_budget("_upgrade"))
        )
        .drop("_tier", "_upgrade")
    )


def count_matches(
    searches: DataFrame, offers: DataFrame, filter_cols: Sequence[str]
) -> DataFrame:
    """Add a `matches` column with the number of offers that match each search.

    Searches are unioned with the offer counts per price. Within a filter combination, each search
    sorts after all prices within its budget, so the running total at that row is its match count.
    """
    offer_counts = offers.groupBy(*filter_cols, "price").agg(
        count("*").alias("_offers")
    )
    price_counts = (
        _explode_filter_combinations(offer_counts, filter_cols)
        .groupBy(*filter_cols, "price")
        .agg(F.sum("_offers").alias("_offers"))
    )
    search_budgets = searches.withColumns({"price": _budget(), "_offers": lit(0)})
    is_search = col("_offers") == 0
    combined = price_counts.unionByName(
        search_budgets, allowMissingColumns=True
    ).withColumn("_rung", struct("price", is_search.alias("is_search")))
    return (
        running_total(materialize(combined, "ladder"), filter_cols, "_rung", "_offers")
        .filter(is_search)
        .select(*searches.columns, col("running").alias("matches"))
    )
