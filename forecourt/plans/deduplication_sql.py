"""DuckDB reference queries for the deduplication jobs."""

from forecourt.cars_sql import ADS, LATEST_ADS

_CARS = f"""(
    SELECT *,
        CASE WHEN make IS NOT NULL AND model IS NOT NULL AND city IS NOT NULL
            AND year <> 0 AND mileage <> 0
        THEN json_array(make, model, year, mileage, city)::VARCHAR END AS car
    FROM {LATEST_ADS})"""

DEDUPLICATE_ADS = f"SELECT {ADS} FROM {LATEST_ADS}"

CHECK_DUPLICATES = f"""
    SELECT 'raw' AS stage, count(DISTINCT unique_id) AS distinct_ids, count(unique_id) AS sum_ids
    FROM raw_ads
    UNION ALL
    SELECT 'dedup', count(DISTINCT unique_id), count(unique_id) FROM {LATEST_ADS}"""

DISTINCT_AD_ROWS = f"""
    SELECT min(record_id) AS first_record_id, {ADS}, count(*) AS copies FROM raw_ads GROUP BY ALL"""

DEDUP_REPOSTED_CARS = f"""
    SELECT unique_id, date, price, count(*) OVER same_car AS ads,
        min(date) OVER same_car AS first_date
    FROM {_CARS}
    WINDOW same_car AS (PARTITION BY car, if(car IS NULL, unique_id, NULL))
    QUALIFY row_number() OVER (same_car ORDER BY date DESC NULLS LAST, record_id DESC) = 1"""

SAME_CAR_CLUSTERS = f"""
    WITH RECURSIVE
    cars AS MATERIALIZED {_CARS},
    linked AS MATERIALIZED (
        SELECT a.unique_id AS one, b.unique_id AS other FROM cars a JOIN cars b USING (car)
        UNION
        SELECT a.unique_id, b.unique_id FROM cars a JOIN cars b USING (url_anonymized)),
    reachable(unique_id, reached) AS (
        SELECT unique_id, unique_id FROM cars
        UNION
        SELECT unique_id, other FROM reachable JOIN linked ON reached = one)
    SELECT unique_id, min(reached) AS cluster_id, count(*) AS cluster_ads
    FROM reachable GROUP BY ALL"""
