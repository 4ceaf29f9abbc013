"""DuckDB SQL for the expected final output of the streams that keep one row per ad."""

from forecourt.cars_sql import ADS, LATEST_MESSAGES, SHORT_AD_COLUMNS
from forecourt.plans.exports_sql import EXPORTED_RECORDS

STREAM_LATEST_ADS = f"SELECT message_id, {ADS} FROM {LATEST_MESSAGES}"

STREAM_INSIGHTS_STORE = f"""
    SELECT {SHORT_AD_COLUMNS}, deal, exported_on FROM {EXPORTED_RECORDS}
    QUALIFY row_number() OVER (
        PARTITION BY unique_id ORDER BY exported_on DESC, line_id DESC) = 1"""

STREAM_FIRST_SEEN_ADS = """
    SELECT unique_id, message_id, date, make, model, price
    FROM ad_updates WHERE unique_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY queued_at, message_id) = 1"""
