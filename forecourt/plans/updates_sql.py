"""DuckDB SQL equivalents of the incremental update jobs."""

from forecourt.cars_sql import (
    ADS,
    LATEST_ADS,
    INSIGHTS,
    LATEST_MESSAGES,
    MEANS,
    SHORT_AD_COLUMNS,
    graded,
    with_means,
)

MERGE_AD_UPDATES = f"""
    SELECT {ADS},
        CASE WHEN NOT delivered THEN 'kept'
            WHEN count(*) OVER of_ad = 1 THEN 'inserted' ELSE 'updated' END AS action
    FROM (
        SELECT {ADS}, false AS delivered FROM {LATEST_ADS}
        UNION ALL
        SELECT {ADS}, true FROM {LATEST_MESSAGES})
    WINDOW of_ad AS (PARTITION BY unique_id)
    QUALIFY row_number() OVER (of_ad ORDER BY date DESC NULLS LAST, delivered DESC) = 1"""

BASELINE_INCREMENTAL = f"""
    SELECT make, model, count(*) AS ads, {MEANS} FROM ({MERGE_AD_UPDATES}) GROUP BY ALL"""

FULL_REGRADE = f"""
    WITH merged AS ({MERGE_AD_UPDATES}) SELECT {SHORT_AD_COLUMNS}, deal FROM {graded(with_means("merged"))}"""

REGRADE_AFTER_UPDATES = f"""
    WITH merged AS ({MERGE_AD_UPDATES})
    SELECT unique_id, earlier.deal AS old_deal, later.deal AS new_deal,
        CASE action WHEN 'inserted' THEN 'new_ad' WHEN 'updated' THEN 'new_version'
            ELSE 'baseline' END AS cause
    FROM {graded(with_means("merged"))} later LEFT JOIN {INSIGHTS} earlier USING (unique_id)
    WHERE old_deal IS DISTINCT FROM new_deal"""

PRICE_DROP_NOTICES = f"""
    SELECT unique_id, b.make, b.model, a.price AS old_price, b.price AS new_price,
        (a.price - b.price) / a.price AS cut_share, deal
    FROM {LATEST_ADS} a JOIN {graded(with_means(LATEST_MESSAGES, LATEST_ADS))} b USING (unique_id)
    WHERE (a.date IS NULL OR b.date >= a.date)
        AND a.make IS NOT DISTINCT FROM b.make AND a.model IS NOT DISTINCT FROM b.model
        AND a.price > 0 AND b.price > 0 AND round(cut_share, 12) >= 0.05"""
