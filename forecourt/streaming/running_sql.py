"""DuckDB reference queries for the final state of the running aggregates."""

from forecourt.cars_sql import LATEST_MESSAGES, MEANS, utc_day

STREAM_RUNNING_BASELINE = f"""
    SELECT make, model, count(*) AS ads, {MEANS} FROM {LATEST_MESSAGES} GROUP BY ALL"""

STREAM_DAILY_DUPLICATE_AUDIT = f"""
    SELECT {utc_day("ifnull(crawled_at, queued_at)")} AS crawl_day,
        count(*) FILTER (counts) AS sum_ids,
        count(DISTINCT message_id) FILTER (counts) AS messages,
        count(DISTINCT unique_id) FILTER (counts) AS distinct_ids,
        count(*) FILTER (late) AS late_rows
    FROM (
        SELECT *, (epoch_us(queued_at) - epoch_us(crawled_at) > 48 * 3600000000) IS TRUE AS late,
            NOT late AND unique_id IS NOT NULL AS counts
        FROM ad_updates)
    GROUP BY ALL"""
