"""DuckDB SQL for the expected final output of the streams that grade against a static baseline."""

from forecourt.cars_sql import (
    BEST_DEAL_FIRST,
    LATEST_ADS,
    LATEST_MESSAGES,
    MATCHES_SEARCH,
    SHORT_AD_COLUMNS,
    graded,
    utc_day,
    with_means,
)

GRADED_MESSAGES = graded(
    with_means(
        "(SELECT DISTINCT * FROM ad_updates WHERE unique_id IS NOT NULL)", LATEST_ADS
    )
)

OUTBOX_GRADES = f"SELECT message_id, unique_id, deal FROM {GRADED_MESSAGES}"

STREAM_LIVE_INSIGHTS = f"""
    SELECT {SHORT_AD_COLUMNS}, deal FROM {graded(with_means(LATEST_MESSAGES, LATEST_ADS))}"""

STREAM_SEARCH_ALERTS = f"""
    SELECT search_id, {utc_day("queued_at")} AS alert_day, user_id, unique_id, deal, price
    FROM saved_searches s JOIN {GRADED_MESSAGES} a ON {MATCHES_SEARCH}
    QUALIFY row_number() OVER (
        PARTITION BY search_id, alert_day ORDER BY {BEST_DEAL_FIRST}, price, message_id) = 1"""
