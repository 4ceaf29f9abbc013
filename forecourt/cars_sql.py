"""The rules for car ads as DuckDB SQL.

Each `*_sql` module states what the jobs beside it return, in the plainest SQL and with no regard
for scale. The tests compare the two. These are the parts that the statements share.

DuckDB lowers case letter by letter, so it differs from the jobs on dotted İ and final Σ.
"""

ADS = """city, content_chunk, country, date, make, mileage, model, price, region, title_chunk,
    unique_id, url_anonymized, year, doors, fuel, car_type, transmission, color"""

SHORT_AD_COLUMNS = """city, country, date, make, mileage, model, price, region, unique_id, year, doors, fuel,
    car_type, transmission, color"""

LATEST_ADS = """(
    SELECT * FROM raw_ads
    QUALIFY row_number() OVER (
        PARTITION BY unique_id ORDER BY date DESC NULLS LAST, record_id DESC) = 1)"""

LATEST_MESSAGES = """(
    SELECT * FROM ad_updates WHERE unique_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY unique_id ORDER BY date DESC NULLS LAST, message_id DESC) = 1)"""

KNOWN_VALUES = f"""(
    SELECT * FROM (
        SELECT make, model, unnest(['mileage', 'price', 'year']) AS metric,
            unnest([mileage, price, year]) AS value
        FROM {LATEST_ADS})
    WHERE value <> 0)"""

MEANS = ", ".join(
    f"avg({name}) FILTER ({name} <> 0) AS avg_{name}"
    for name in ("mileage", "price", "year")
)

DEAL_GRADE = "['Bad', 'Average', 'Interesting', 'Good'][1 + mileage_score + price_score + year_score]"

BEST_DEAL_FIRST = "list_position(['Good', 'Interesting', 'Average', 'Bad'], deal)"

MATCHES_SEARCH = """(s.make IS NULL OR s.make = a.make) AND (s.model IS NULL OR s.model = a.model)
    AND (s.region IS NULL OR s.region = a.region)
    AND (s.max_price IS NULL OR a.price <= s.max_price)
    AND a.deal IN ('Good', 'Interesting') AND a.price > 0"""


def utc_day(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))::DATE"


def with_means(ads: str, market: str | None = None, keys: str = "make, model") -> str:
    """`ads` with the means of their group in `market`, by default among themselves."""
    return f"""(
        SELECT * FROM {ads}
        LEFT JOIN (SELECT {keys}, {MEANS} FROM {market or ads} GROUP BY ALL) USING ({keys}))"""


def graded(
    ads_with_means: str, gaps: tuple[object, object, object] = (50000, 4000, 3)
) -> str:
    """The rows with their three scores and `deal` by the main rules."""
    mileage_gap, price_gap, year_gap = gaps
    return f"""(
        SELECT *, {DEAL_GRADE} AS deal FROM (
            SELECT *,
                (ifnull(avg_mileage, 0) - if(mileage <> 0, mileage, 800000) > {mileage_gap})::INT
                    AS mileage_score,
                (ifnull(avg_price, 0) - if(price <> 0, price, 100000) > {price_gap})::INT
                    AS price_score,
                ((year - ifnull(avg_year, 3000) > {year_gap}) IS TRUE)::INT AS year_score
            FROM {ads_with_means}))"""


INSIGHTS = graded(with_means(LATEST_ADS))
