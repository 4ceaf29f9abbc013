"""DuckDB SQL equivalents of the jobs that grade against alternative baselines."""

from forecourt.cars_sql import LATEST_ADS, MEANS, graded, with_means

_MONTH_END_SNAPSHOTS = """(
    SELECT as_of, raw_ads.*
    FROM (SELECT DISTINCT last_day(date) AS as_of FROM raw_ads) JOIN raw_ads ON date <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, unique_id ORDER BY date DESC, record_id DESC) = 1)"""

MONTHLY_INSIGHTS_BACKFILL = f"""
    SELECT as_of, unique_id, date, deal
    FROM {graded(with_means(_MONTH_END_SNAPSHOTS, keys="as_of, make, model"))}"""

_WITH_TRAILING_MEANS = f"""(
    SELECT * FROM ads LEFT JOIN (
        SELECT make, model, own.date, {MEANS}
        FROM (SELECT DISTINCT make, model, date FROM ads) own JOIN ads USING (make, model)
        WHERE own.date - ads.date BETWEEN 0 AND 89 GROUP BY ALL) USING (make, model, date))"""

TRAILING_BASELINE_DEALS = f"""
    WITH ads AS {LATEST_ADS}
    SELECT unique_id, avg_mileage, avg_price, avg_year, deal FROM {graded(_WITH_TRAILING_MEANS)}"""

FALLBACK_BASELINE_DEALS = f"""
    WITH ads AS {LATEST_ADS},
    of_model AS (SELECT make, model, count(*) AS baseline_ads, {MEANS} FROM ads GROUP BY ALL),
    of_make AS (SELECT make, count(*) AS baseline_ads, {MEANS} FROM ads GROUP BY ALL),
    of_all AS (SELECT count(*) AS baseline_ads, {MEANS} FROM ads),
    choices AS (
        SELECT 1 AS choice, * FROM ads JOIN of_model USING (make, model) WHERE baseline_ads >= 10
        UNION ALL BY NAME
        SELECT 2 AS choice, * FROM ads JOIN of_make USING (make) WHERE baseline_ads >= 10
        UNION ALL BY NAME
        SELECT 3 AS choice, * FROM ads, of_all)
    SELECT unique_id, ['model', 'make', 'all'][choice] AS baseline_level, baseline_ads, deal
    FROM {graded("choices")} QUALIFY choice = min(choice) OVER (PARTITION BY unique_id)"""

MEDIAN_BASELINE_DEALS = f"""
    WITH ads AS {LATEST_ADS},
    compared AS (
        SELECT * FROM ads LEFT JOIN (
            SELECT make, model, median(mileage::DOUBLE) FILTER (mileage <> 0) AS avg_mileage,
                median(price) FILTER (price <> 0) AS avg_price,
                median(year::DOUBLE) FILTER (year <> 0) AS avg_year
            FROM ads GROUP BY ALL) USING (make, model))
    SELECT unique_id, avg_mileage AS median_mileage, avg_price AS median_price,
        avg_year AS median_year, deal
    FROM {graded("compared")}"""

COMPARABLE_ADS_PRICE = f"""
    WITH usable AS (
        SELECT unique_id, make, model, year::BIGINT AS year, mileage::BIGINT AS mileage, price
        FROM {LATEST_ADS}
        WHERE make IS NOT NULL AND model IS NOT NULL AND mileage <> 0 AND price <> 0 AND year <> 0)
    SELECT a.unique_id, count(b.unique_id) AS peers, avg(b.price) AS peer_price,
        ((peer_price - a.price > 4000) IS TRUE)::INT AS price_score
    FROM usable a LEFT JOIN usable b
        ON a.make = b.make AND a.model = b.model AND a.unique_id <> b.unique_id
        AND abs(a.year - b.year) <= 1 AND abs(a.mileage - b.mileage) <= 20000
    GROUP BY a.unique_id, a.price"""

LEAVE_ONE_OUT_DEALS = f"""
    WITH ads AS {LATEST_ADS},
    compared AS (
        SELECT * FROM ads LEFT JOIN (
            SELECT own.unique_id, {MEANS}
            FROM (SELECT unique_id, make, model FROM ads) own JOIN ads USING (make, model)
            WHERE own.unique_id <> ads.unique_id GROUP BY ALL) USING (unique_id))
    SELECT unique_id, a.avg_mileage, a.avg_price, a.avg_year, a.deal, b.deal AS usual_deal
    FROM {graded("compared")} a JOIN {graded(with_means("ads"))} b USING (unique_id)"""
