"""DuckDB SQL equivalents of the storage layout jobs."""

from forecourt.cars_sql import INSIGHTS

ADS_BY_DATE_FOLDERS = """
    SELECT date, count(*) AS row_count, count(DISTINCT unique_id) AS distinct_ids,
        count(*) / (SELECT count(*) FROM raw_ads) AS row_share
    FROM raw_ads GROUP BY date"""

COLOCATED_AD_TABLES = f"""
    SELECT unique_id, date, make, model, price, mileage_score, price_score, year_score, deal
    FROM {INSIGHTS}"""
