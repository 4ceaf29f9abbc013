"""DuckDB reference queries for the delivery jobs."""

from forecourt.cars_sql import (
    BEST_DEAL_FIRST,
    LATEST_ADS,
    INSIGHTS,
    LATEST_MESSAGES,
    MATCHES_SEARCH,
    graded,
    with_means,
)

GRADED_NEW_ADS = f"""(
    SELECT * FROM {graded(with_means(LATEST_MESSAGES, LATEST_ADS))}
    WHERE unique_id NOT IN (SELECT unique_id FROM raw_ads))"""

TOP_DEALS_PER_MODEL = f"""
    SELECT make, model,
        row_number() OVER (
            PARTITION BY make, model ORDER BY {BEST_DEAL_FIRST}, price, unique_id)::INT AS place,
        unique_id, deal, price, mileage, year
    FROM {INSIGHTS} WHERE make IS NOT NULL AND model IS NOT NULL AND price > 0
    QUALIFY place <= 10"""

MAIL_DIGESTS = f"""
    SELECT user_id,
        row_number() OVER (
            PARTITION BY user_id ORDER BY {BEST_DEAL_FIRST}, price, unique_id)::INT AS place,
        unique_id, deal, price
    FROM (
        SELECT DISTINCT user_id, unique_id, deal, price
        FROM saved_searches s JOIN {INSIGHTS} a ON {MATCHES_SEARCH})
    QUALIFY place <= 5"""

INSIGHTS_SEARCH_INDEX = rf"""
    WITH texts AS (
        SELECT unique_id, deal, unnest(['make', 'model', 'city', 'region']) AS field,
            unnest([make, model, city, region]) AS text
        FROM {INSIGHTS})
    SELECT field, term, count(DISTINCT unique_id) AS ads,
        count(DISTINCT unique_id) FILTER (deal = 'Good') AS good_ads
    FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term FROM texts)
    GROUP BY ALL"""

SAVED_SEARCH_REACH = f"""
    SELECT search_id, user_id, count(unique_id) AS deals
    FROM saved_searches s LEFT JOIN {INSIGHTS} a ON {MATCHES_SEARCH}
    GROUP BY ALL"""
