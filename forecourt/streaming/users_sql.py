"""DuckDB reference query for the output of the delivery job."""

from forecourt.cars_sql import BEST_DEAL_FIRST, MATCHES_SEARCH
from forecourt.plans.exports_sql import EXPORT_CHANGES, DEDUPLICATED_EXPORT_RECORDS

EXPORTS_TO_USERS_RUN = f"""
    WITH of_exports AS {DEDUPLICATED_EXPORT_RECORDS},
    news AS (
        SELECT of_exports.* FROM of_exports JOIN ({EXPORT_CHANGES}) USING (exported_on, unique_id)),
    matches AS (
        SELECT DISTINCT exported_on, user_id, unique_id, deal, price
        FROM saved_searches s JOIN news a ON {MATCHES_SEARCH})
    SELECT 'mail' AS channel, exported_on, user_id, unique_id,
        row_number() OVER (
            PARTITION BY exported_on, user_id
            ORDER BY {BEST_DEAL_FIRST}, price, unique_id)::INT AS place,
        deal, price
    FROM matches QUALIFY place <= 5
    UNION ALL
    SELECT 'post', exported_on, NULL, unique_id, NULL, deal, price FROM news
    UNION ALL
    SELECT 'store', exported_on, NULL, unique_id, NULL, deal, price FROM of_exports
    QUALIFY exported_on = max(exported_on) OVER (PARTITION BY unique_id)"""
