"""DuckDB reference query for the depreciation regression, computed from correlations."""

from forecourt.cars_sql import LATEST_ADS

DEPRECIATION_BY_MODEL = f"""
    WITH usable AS (
        SELECT make, model, ln(price) AS y, year - 2000 AS x, mileage / 10000 AS z
        FROM {LATEST_ADS}
        WHERE make IS NOT NULL AND model IS NOT NULL AND price > 0
            AND mileage BETWEEN 1 AND 3000000 AND year BETWEEN 1950 AND 2030),
    moments AS (
        SELECT make, model, count(*) AS ads, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
            regr_slope(y, x) - regr_slope(y, z) * regr_slope(z, x) AS own_x,
            regr_slope(y, z) - regr_slope(y, x) * regr_slope(x, z) AS own_z,
            if(count(DISTINCT x) > 1 AND count(DISTINCT z) > 1 AND abs(corr(x, z)) <= 0.9999,
                1 - corr(x, z) ** 2, NULL) AS unshared
        FROM usable GROUP BY ALL HAVING ads >= 20)
    SELECT make, model, ads, mean_y - (own_x * mean_x + own_z * mean_z) / unshared AS intercept,
        own_x / unshared AS per_year, own_z / unshared AS per_10000_km
    FROM moments"""
