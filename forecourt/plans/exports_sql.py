"""DuckDB reference queries for the export jobs."""

from forecourt.cars_sql import INSIGHTS, SHORT_AD_COLUMNS
from forecourt.plans.feed_sql import try_cast_field
from forecourt.schemas import (
    DESCRIBED_EXPORT_FIELDS,
    EXPORT_FIELDS,
    INSIGHT_FIELDS,
    TEXT,
)

_TYPED_COLUMNS = ", ".join(
    f"{try_cast_field(f'fields[{position}]', field)} AS {field.name}"
    for position, field in enumerate(EXPORT_FIELDS, 1)
)

_CAST_FAILURES = ", ".join(
    f"if(fields[{position}] IS NOT NULL AND {field.name} IS NULL, '{field.name}', NULL)"
    for position, field in enumerate(EXPORT_FIELDS, 1)
)

_VALIDATED_LINES = rf"""(
    SELECT line_id, exported_on, line, {_TYPED_COLUMNS}, concat_ws(',', {_CAST_FAILURES}) AS failures,
        CASE WHEN len(fields) <> 16 OR NOT regexp_full_match(line, '([^\\]|\\.)*') THEN 'malformed'
            WHEN unique_id IS NULL THEN 'missing_id'
            WHEN failures <> '' THEN 'bad_value' END AS reason
    FROM (
        SELECT *, [nullif(regexp_replace(field, '\\(.)', '\1', 'g'), '')
            FOR field IN regexp_extract_all(line || ',', '((?:[^,\\]|\\.)*),', 1)] AS fields
        FROM export_lines))"""

EXPORTED_RECORDS = f"(SELECT * FROM {_VALIDATED_LINES} WHERE reason IS NULL)"

DEDUPLICATED_EXPORT_RECORDS = f"""(
    SELECT * FROM {EXPORTED_RECORDS}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY exported_on, unique_id))"""

EXPORT_REJECTS = f"""
    SELECT line_id, exported_on, reason,
        if(reason = 'bad_value', failures, NULL) AS bad_fields, line
    FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({field.name}, '') AS {field.name}" if field.type == TEXT else field.name
    for field in INSIGHT_FIELDS
)

UNLOAD_INSIGHTS_CSV = f"SELECT {_EMPTY_AS_NULL} FROM {INSIGHTS}"

_FORMATTED_COLUMNS = ", ".join(
    (
        f"nullif({field.name}::VARCHAR, '') AS {field.name}"
        if field.type == TEXT
        else field.name
    )
    for field in DESCRIBED_EXPORT_FIELDS
)

UNLOAD_AND_FORMAT_RUN = f"""
    SELECT {_FORMATTED_COLUMNS},
        len(string_split(concat({SHORT_AD_COLUMNS}, content_chunk), chr(10)))::INT AS csv_lines
    FROM {INSIGHTS} WHERE unique_id <> ''"""

EXPORT_CHANGES = f"""
    WITH records AS (
        SELECT exported_on, unique_id, deal, price, ({SHORT_AD_COLUMNS}, deal) AS content
        FROM {DEDUPLICATED_EXPORT_RECORDS}),
    exports AS (
        SELECT exported_on, lead(exported_on) OVER (ORDER BY exported_on) AS next_export
        FROM export_lines GROUP BY exported_on),
    carried AS (
        SELECT records.* REPLACE (next_export AS exported_on)
        FROM records JOIN exports USING (exported_on) WHERE next_export IS NOT NULL)
    SELECT exported_on, unique_id,
        CASE WHEN a.unique_id IS NULL THEN 'added' WHEN b.unique_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        a.deal AS old_deal, b.deal AS new_deal, a.price AS old_price, b.price AS new_price
    FROM carried a FULL JOIN records b USING (exported_on, unique_id)
    WHERE a.content IS DISTINCT FROM b.content"""

DAYS_ON_MARKET = f"""
    WITH ads AS (
        SELECT first(deal ORDER BY exported_on) AS deal, min(exported_on) AS first_seen,
            max(exported_on) AS last_seen
        FROM {DEDUPLICATED_EXPORT_RECORDS} GROUP BY unique_id),
    ends AS (
        SELECT *, (SELECT min(exported_on) FROM export_lines WHERE exported_on > last_seen) AS ended
        FROM ads),
    counts AS (
        SELECT deal, (ifnull(ended, last_seen) - first_seen)::INT AS days, count(ended) AS gone,
            count(*) - gone AS still_listed
        FROM ends GROUP BY deal, days),
    risks AS (
        SELECT deal, days,
            sum(gone + still_listed) OVER (PARTITION BY deal ORDER BY days DESC)::BIGINT AS at_risk,
            gone, still_listed
        FROM counts)
    SELECT *, product(1 - gone / at_risk) OVER (PARTITION BY deal ORDER BY days) AS staying
    FROM risks"""
