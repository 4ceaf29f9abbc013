"""DuckDB SQL equivalents of the grading jobs."""

from forecourt.cars_sql import (
    LATEST_ADS,
    DEAL_GRADE,
    INSIGHTS,
    SHORT_AD_COLUMNS,
    with_means,
)


def _conditional_scores_sql(
    mileage_condition: str, price_condition: str, year_condition: str
) -> str:
    return f"""
        SELECT unique_id,
            (({mileage_condition} AND avg_mileage - mileage > 50000) IS TRUE)::INT AS mileage_score,
            (({price_condition} AND avg_price - price > 4000) IS TRUE)::INT AS price_score,
            (({year_condition} AND year - avg_year > 3) IS TRUE)::INT AS year_score,
            {DEAL_GRADE} AS deal
        FROM {with_means(LATEST_ADS)}"""


DEAL_INSIGHTS = f"SELECT {SHORT_AD_COLUMNS}, deal FROM {INSIGHTS}"

INSIGHTS_PREVIEW = f"{DEAL_INSIGHTS} ORDER BY unique_id LIMIT 200"

AD_SCORES = f"""
    SELECT unique_id, avg_mileage, avg_price, avg_year, mileage_score, price_score, year_score
    FROM {INSIGHTS}"""

AD_SCORES_GUARDED = _conditional_scores_sql("mileage <> 0", "price <> 0", "year <> 0")

AD_SCORES_ZERO_AS_VALUE = _conditional_scores_sql(
    *["avg_mileage + avg_price + avg_year IS NOT NULL"] * 3
)
