"""DuckDB reference queries for the baseline jobs."""

from forecourt.cars_sql import LATEST_ADS, KNOWN_VALUES, MEANS

MODEL_BASELINE = f"SELECT make, model, {MEANS} FROM {LATEST_ADS} GROUP BY ALL"

SINGLE_METRIC_BASELINES = f"""
    SELECT metric, make, model, count(*) AS known_values, avg(value) AS mean_value
    FROM {KNOWN_VALUES} GROUP BY ALL"""

BASELINE_WITH_ZEROS = f"""
    SELECT make, model, avg(mileage) AS avg_mileage, avg(price) AS avg_price, avg(year) AS avg_year,
        avg_mileage - avg(mileage) FILTER (mileage <> 0) AS mileage_bias,
        avg_price - avg(price) FILTER (price <> 0) AS price_bias,
        avg_year - avg(year) FILTER (year <> 0) AS year_bias
    FROM {LATEST_ADS} GROUP BY make, model"""

COMPLETE_BASELINE = f"""
    SELECT make, model, avg_year, avg_mileage, avg_price
    FROM ({MODEL_BASELINE}) WHERE COLUMNS(*) IS NOT NULL"""


def _normalize_name(column: str) -> str:
    """Return SQL that normalizes case, accents and whitespace in `column`.

    Exact for Latin, Greek and Cyrillic letters; DuckDB cannot leave text Unicode-decomposed.
    """
    return rf"trim(regexp_replace(lower(strip_accents({column})), '[ \t\r\n]+', ' ', 'g'), ' ')"


FOLDED_NAME_BASELINE = f"""
    SELECT {_normalize_name("make")} AS make_key, {_normalize_name("model")} AS model_key, count(*) AS ads,
        count(DISTINCT (make, model)) AS spellings, {MEANS}
    FROM {LATEST_ADS} WHERE make_key <> '' AND model_key <> '' GROUP BY ALL"""

CLIPPED_BASELINE = f"""
    WITH RECURSIVE clipping(make, model, metric, total, rounds, remaining) AS (
        SELECT make, model, metric, count(*), 0, list(value)
        FROM {KNOWN_VALUES} WHERE make IS NOT NULL AND model IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT make, model, metric, total, rounds + 1,
            [x FOR x IN remaining IF abs(x - mean) <= 3 * deviation + 0.000001] AS inliers
        FROM (
            SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation
            FROM clipping)
        WHERE len(inliers) < len(remaining))
    SELECT make, model, metric, len(remaining) AS kept, total - len(remaining) AS removed, rounds,
        list_avg(remaining) AS mean_value
    FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY make, model, metric)"""
