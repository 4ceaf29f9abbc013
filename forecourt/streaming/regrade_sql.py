"""DuckDB SQL for the expected daily grade notices, recomputing every ad's grade for each day."""

from forecourt.cars_sql import LATEST_ADS, graded, utc_day, with_means

STREAM_REGRADE_NOTIFICATIONS = f"""
    WITH versions AS (
        SELECT DATE '-infinity' AS since, * FROM {LATEST_ADS}
        UNION ALL BY NAME
        SELECT {utc_day("queued_at")} AS since, * FROM ad_updates),
    states AS (
        SELECT notice_day, unique_id, make, model, mileage, price, year
        FROM (SELECT DISTINCT since AS notice_day FROM versions)
        JOIN versions ON since <= notice_day AND unique_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY notice_day, unique_id
            ORDER BY date DESC NULLS LAST, message_id DESC NULLS LAST) = 1)
    SELECT notice_day, unique_id,
        lag(deal) OVER (PARTITION BY unique_id ORDER BY notice_day) AS old_deal, deal AS new_deal
    FROM {graded(with_means("states", keys="notice_day, make, model"))}
    QUALIFY isfinite(notice_day) AND old_deal IS DISTINCT FROM new_deal"""
