"""DuckDB SQL equivalents of the feed jobs.

DuckDB's JSON parser also accepts NaN and trailing commas, which the jobs reject as malformed.
"""

from forecourt.cars_sql import utc_day
from forecourt.schemas import AD_FIELDS, TEXT, Field

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
}


def try_cast_field(expr: str, field: Field) -> str:
    """Build SQL that casts `expr` to the field's type, yielding null for invalid values."""
    if field.type == TEXT:
        return f"left({expr}, {field.width})" if field.width else expr
    sql_type = field.type.simpleString()
    cast_expr = f"try_cast({expr} AS {sql_type})"
    matches_pattern = f"regexp_full_match({expr}, '{_TYPE_PATTERNS[sql_type]}')"
    return f"if({matches_pattern} AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _blank_to_null(field: Field) -> str:
    raw_value = f"sent['{field.json_name}']"
    return rf"if(regexp_full_match({raw_value}, '[ \t\r\n]*'), NULL, {raw_value})"


_JSON_OBJECTS = "(SELECT * FROM ad_feed WHERE if(json_valid(line), json_type(line), NULL) = 'OBJECT')"

_JSON_ENTRIES = f"""(
    SELECT line_id, delivered_at, key, type, value ->> '$' AS text
    FROM {_JSON_OBJECTS}, json_each(line)
    QUALIFY id = max(id) OVER (PARTITION BY line_id, key))"""

_TYPED_COLUMNS = ", ".join(
    f"{try_cast_field(_blank_to_null(field), field)} AS {field.name}"
    for field in AD_FIELDS
)

_CAST_FAILURES = ", ".join(
    f"if({_blank_to_null(field)} IS NOT NULL AND {field.name} IS NULL, '{field.name}', NULL)"
    for field in AD_FIELDS
    if field.type != TEXT
)

VALIDATED_LINES = f"""(
    SELECT *, concat_ws(',', {_CAST_FAILURES}) AS failures,
        CASE WHEN line_id NOT IN (SELECT line_id FROM {_JSON_OBJECTS}) THEN 'malformed'
            WHEN unique_id IS NULL THEN 'missing_id'
            WHEN failures <> '' THEN 'bad_value' END AS reason
    FROM (
        SELECT *, {_TYPED_COLUMNS}
        FROM ad_feed LEFT JOIN (
            SELECT line_id, map_from_entries(list((key, text))) AS sent FROM {_JSON_ENTRIES} GROUP BY ALL
        ) USING (line_id)))"""

FEED_REJECTS = f"""
    SELECT line_id, file_name, reason, if(reason = 'bad_value', failures, NULL) AS bad_fields, line
    FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"""

LOAD_FILES_ALL_OR_NOTHING = f"""
    SELECT file_name, count(*) AS lines, count(reason) AS bad_lines,
        min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
        if(bad_lines = 0, 'loaded', 'failed') AS status, if(bad_lines = 0, lines, 0) AS rows_loaded
    FROM {VALIDATED_LINES} GROUP BY file_name"""

FEED_RECONCILIATION = f"""
    SELECT file_name, count(*) AS lines, count(reason) AS rejected,
        count(*) FILTER (reason IS NULL AND place > 1) AS superseded,
        count(*) FILTER (reason IS NULL AND place = 1) AS current_ads
    FROM (
        SELECT file_name, reason, row_number() OVER (
            PARTITION BY reason, unique_id
            ORDER BY date DESC NULLS LAST, delivered_at DESC, line_id DESC) AS place
        FROM {VALIDATED_LINES})
    GROUP BY file_name"""

FEED_SCHEMA_INFERENCE = f"""
    SELECT key AS field,
        CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL)
                FILTER (kind IS NOT NULL) THEN 'long'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS inferred_type,
        count(*) AS lines, count(*) - count(kind) AS null_values,
        {utc_day("min(delivered_at)")} AS first_seen
    FROM (SELECT *, nullif(type, 'NULL') AS kind FROM {_JSON_ENTRIES}) GROUP BY key"""

_WIDTHS = ", ".join(
    f"('{field.name}', '{field.json_name}', {field.width or 'NULL'})"
    for field in AD_FIELDS
)

FEED_CLEANING_REPORT = rf"""
    WITH widths(column_name, json_name, width) AS (VALUES {_WIDTHS}),
    fates AS (
        SELECT column_name,
            CASE WHEN sent[json_name] IS NULL THEN 'absent'
                WHEN regexp_full_match(sent[json_name], '[ \t\r\n]*') THEN 'blanked'
                WHEN length(sent[json_name]) > width THEN 'cut'
                ELSE 'kept' END AS fate
        FROM widths, {VALIDATED_LINES} WHERE reason IS NULL)
    SELECT column_name, count(*) FILTER (fate = 'absent') AS absent,
        count(*) FILTER (fate = 'blanked') AS blanked, count(*) FILTER (fate = 'cut') AS cut,
        count(*) FILTER (fate = 'kept') AS kept
    FROM widths LEFT JOIN fates USING (column_name) GROUP BY ALL"""
