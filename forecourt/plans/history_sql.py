"""DuckDB SQL equivalents of the ad version history jobs."""

from forecourt.cars_sql import INSIGHTS

AD_VERSION_NUMBERS = """
    SELECT unique_id,
        row_number() OVER (of_ad ORDER BY date DESC NULLS LAST, record_id DESC) AS ad_number,
        dense_rank() OVER (of_ad ORDER BY date DESC NULLS LAST) AS date_number,
        record_id, date
    FROM raw_ads WINDOW of_ad AS (PARTITION BY unique_id)"""

LATEST_DATE_CONFLICTS = """
    SELECT unique_id, date,
        count(DISTINCT (make, model, mileage, price, year)) AS variants,
        count(DISTINCT record_id) AS records,
        min(price) FILTER (price <> 0) AS min_price, max(price) FILTER (price <> 0) AS max_price
    FROM (
        SELECT * FROM raw_ads
        QUALIFY date IS NOT DISTINCT FROM max(date) OVER (PARTITION BY unique_id))
    GROUP BY ALL HAVING variants > 1"""

DEDUP_FILL_UNKNOWNS = """
    WITH versions AS (
        SELECT unique_id, date, make, model, nullif(mileage, 0) AS mileage,
            nullif(price, 0) AS price, nullif(year, 0) AS year,
            row_number() OVER (
                PARTITION BY unique_id ORDER BY date DESC NULLS LAST, record_id DESC) AS place
        FROM raw_ads),
    best AS (
        SELECT unique_id, arg_min(make, place) AS make, arg_min(model, place) AS model,
            arg_min(mileage, place) AS mileage, arg_min(price, place) AS price,
            arg_min(year, place) AS year
        FROM versions GROUP BY ALL)
    SELECT unique_id, v.date, b.make, b.model, b.mileage, b.price, b.year,
        (v.make IS DISTINCT FROM b.make)::INT + (v.model IS DISTINCT FROM b.model)::INT
            + (v.mileage IS DISTINCT FROM b.mileage)::INT
            + (v.price IS DISTINCT FROM b.price)::INT + (v.year IS DISTINCT FROM b.year)::INT
            AS filled
    FROM versions v JOIN best b USING (unique_id) WHERE place = 1"""

AD_PRICE_HISTORY = """
    WITH days AS (
        SELECT unique_id, date, arg_max(price, record_id) AS price
        FROM raw_ads WHERE date IS NOT NULL AND price <> 0 GROUP BY ALL),
    starts AS (
        SELECT * FROM days
        QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY unique_id ORDER BY date))
    SELECT unique_id, date AS valid_from, lead(date) OVER in_time AS valid_to, price,
        price - lag(price) OVER in_time AS price_change
    FROM starts WINDOW in_time AS (PARTITION BY unique_id ORDER BY date)"""

MILEAGE_ROLLBACKS = f"""
    WITH readings AS (
        SELECT unique_id, date, mileage FROM raw_ads
        UNION SELECT unique_id, date, mileage FROM mileage_readings),
    daily AS (
        SELECT unique_id, date AS day, max(mileage) AS stated,
            lag(max(mileage)) OVER (PARTITION BY unique_id ORDER BY date)::BIGINT - stated AS fall
        FROM readings WHERE date IS NOT NULL AND mileage <> 0 GROUP BY unique_id, date)
    SELECT unique_id, mileage, deal, count(*) FILTER (fall > 0) AS falls, max(fall) AS largest_fall,
        max(day) FILTER (fall > 0) AS last_fall, max(stated) AS peak_mileage,
        mileage_score = 1 AND ifnull(avg_mileage, 0) - peak_mileage <= 50000 AS undeserved_point
    FROM {INSIGHTS} JOIN daily USING (unique_id)
    GROUP BY unique_id, mileage, deal, mileage_score, avg_mileage HAVING falls > 0"""
