"""DuckDB SQL equivalents of the report jobs."""

from forecourt.cars_sql import LATEST_ADS, INSIGHTS, graded, with_means
from forecourt.plans.grading_sql import AD_SCORES_GUARDED, AD_SCORES_ZERO_AS_VALUE

_GRADE_COUNTS = ", ".join(
    f"count(*) FILTER (deal = '{grade}') AS {grade.lower()}"
    for grade in ("Bad", "Average", "Interesting", "Good")
)

_METRIC_STATUSES = ", ".join(f"""CASE WHEN ifnull({name}, 0) = 0 THEN 'no_value'
        WHEN make IS NULL OR model IS NULL THEN 'no_baseline'
        WHEN count(nullif({name}, 0)) OVER (PARTITION BY make, model) = 1 THEN 'alone'
        ELSE 'compared' END AS {name}_state""" for name in ("mileage", "price", "year"))

MISSING_VALUE_PROFILE = f"""
    SELECT make, metric, count(*) FILTER (value IS NULL) AS null_values,
        count(*) FILTER (value = 0) AS zero_values, count(*) FILTER (value <> 0) AS known_values,
        min(value) FILTER (value <> 0) AS min_known, max(value) FILTER (value <> 0) AS max_known
    FROM (
        SELECT make, unnest(['mileage', 'price', 'year', 'doors']) AS metric,
            unnest([mileage, price, year, doors]) AS value
        FROM {LATEST_ADS})
    GROUP BY ALL"""

SCORING_POLICY_COMPARISON = f"""
    SELECT main.deal AS main_deal, guarded.deal AS guarded_deal, zero.deal AS zero_deal,
        count(*) AS ads, count(*) FILTER (ifnull(price, 0) = 0) AS unpriced_ads
    FROM {INSIGHTS} main
    JOIN ({AD_SCORES_GUARDED}) guarded USING (unique_id)
    JOIN ({AD_SCORES_ZERO_AS_VALUE}) zero USING (unique_id)
    GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
    WITH gaps AS (
        SELECT * FROM unnest([25000, 50000, 75000]) m(mileage_gap),
            unnest([2000, 4000, 6000]) p(price_gap), unnest([2, 3, 4]) y(year_gap)),
    trials AS (SELECT * FROM gaps, {with_means(LATEST_ADS)})
    SELECT mileage_gap, price_gap, year_gap, {_GRADE_COUNTS}
    FROM gaps LEFT JOIN {graded("trials", ("mileage_gap", "price_gap", "year_gap"))}
        USING (mileage_gap, price_gap, year_gap)
    GROUP BY ALL"""

GRADE_COVERAGE = f"""
    SELECT *, count(*) AS ads FROM (SELECT deal, {_METRIC_STATUSES} FROM {INSIGHTS}) GROUP BY ALL"""

DEAL_MIX_ROLLUP = f"""
    SELECT
        CASE grouping(make, model) WHEN 0 THEN 'model' WHEN 1 THEN 'make' ELSE 'all' END AS level,
        make, model, count(*) AS ads, {_GRADE_COUNTS}
    FROM {INSIGHTS} GROUP BY ROLLUP (make, model)"""

_MARGINS = ", ".join(
    f"""ifnull(1.96 * stddev_samp(nullif({name}, 0)) OVER of_model
        / sqrt(count(nullif({name}, 0)) OVER of_model), 0) AS {name}_margin"""
    for name in ("mileage", "price", "year")
)
_WIDER_GAPS = ("50000 + mileage_margin", "4000 + price_margin", "3 + year_margin")
_NARROWER_GAPS = ("50000 - mileage_margin", "4000 - price_margin", "3 - year_margin")

FRAGILE_GRADES = f"""
    WITH ads AS (
        SELECT *, {_MARGINS} FROM {with_means(LATEST_ADS)}
        WHERE make IS NOT NULL AND model IS NOT NULL
        WINDOW of_model AS (PARTITION BY make, model))
    SELECT unique_id, usual.make, usual.model, usual.deal, worst.deal AS worst_deal,
        best.deal AS best_deal
    FROM {graded("ads")} usual
    JOIN {graded("ads", _WIDER_GAPS)} worst USING (unique_id)
    JOIN {graded("ads", _NARROWER_GAPS)} best USING (unique_id)
    WHERE worst.deal <> best.deal"""

MAKE_PRICE_INDEX = """
    WITH monthly AS (
        SELECT unique_id, make, model, date_trunc('month', date)::DATE AS month, price
        FROM raw_ads WHERE price > 0
        QUALIFY row_number() OVER (
            PARTITION BY unique_id, make, model, month ORDER BY date DESC, record_id DESC) = 1),
    changes AS (
        SELECT make, later.month, later.price / earlier.price AS ratio
        FROM monthly earlier JOIN monthly later USING (unique_id, make, model)
        WHERE later.month = earlier.month + INTERVAL 1 MONTH)
    SELECT make, month, count(*) AS ads, count(*) FILTER (ratio < 1) AS cuts,
        count(*) FILTER (ratio > 1) AS rises, geomean(ratio) AS price_ratio,
        product(geomean(ratio)) OVER (PARTITION BY make ORDER BY month) AS price_index
    FROM changes WHERE ratio BETWEEN 0.5 AND 2 GROUP BY make, month"""

REGIONAL_PRICE_LEVELS = f"""
    WITH ads AS (
        SELECT *, avg(ln(price)) OVER (
            PARTITION BY make, model ORDER BY country, region
            RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS elsewhere
        FROM {LATEST_ADS}
        WHERE price >= 100 AND make IS NOT NULL AND model IS NOT NULL AND region IS NOT NULL)
    SELECT country, region, count(*) AS ads, count(DISTINCT (make, model)) AS models,
        exp(avg(ln(price) - elsewhere)) AS price_level
    FROM ads WHERE elsewhere IS NOT NULL GROUP BY ALL"""
