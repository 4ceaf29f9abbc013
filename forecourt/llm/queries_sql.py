"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

from forecourt.llm.measurements import ABUSIVE_WORDS
from forecourt.llm.quality_rules import BASE_POLICY, CURRENT_POLICY, RULES

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
_LEAD_WORDS = ", ".join(f"lead(word, {offset}) OVER text" for offset in range(13))

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
item_windows AS (
    SELECT item_id, width,
           unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
positions AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
outlooks AS (
    SELECT doc_id, start, [{_LEAD_WORDS}] AS ahead
    FROM positions WINDOW text AS (PARTITION BY doc_id ORDER BY start)),
text_windows AS (
    SELECT doc_id, start, ahead[1 : width] AS phrase
    FROM outlooks, (SELECT DISTINCT width FROM item_windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS position
    FROM text_windows JOIN item_windows USING (phrase)),
found AS (
    SELECT doc_id, count(DISTINCT position) AS hit, count(DISTINCT item) AS met,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(met, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (doc_id)"""

_FAILURE_BITS = " + ".join(
    f"({sql})::BIGINT * {1 << bit}" for bit, sql in enumerate(RULES.values())
)
_FAILED_NAMES = ", ".join(f"IF({sql}, '{name}', NULL)" for name, sql in RULES.items())


def _failure_count_sql(rules: tuple[str, ...]) -> str:
    return " + ".join(f"({RULES[rule]})::INT" for rule in rules)


QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents),
positions AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
windows AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS w
    FROM positions WINDOW text AS (PARTITION BY doc_id ORDER BY start)),
repeated AS (
    SELECT doc_id, start FROM windows WHERE w IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, w) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated) GROUP BY doc_id),
tops AS (
    SELECT doc_id, max(n) AS commonest
    FROM (SELECT doc_id, count(*) AS n FROM positions GROUP BY doc_id, word) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[0-9]')) AS n_digits,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([l FOR l IN lines IF regexp_matches(l, '[.!?"''…»”。！？][\x20\x09-\x0D]*$')])
               AS n_closed_lines,
           coalesce(covered, 0) AS n_repeat_words, coalesce(commonest, 0) AS n_top_word,
           len([w FOR w IN words IF regexp_matches(w, '\pL')]) AS n_letter_words,
           len([w FOR w IN words IF length(w) > 1 AND w = upper(w) AND w <> lower(w)])
               AS n_upper_words,
           len(regexp_extract_all(body, '(?i)\b(?:{"|".join(ABUSIVE_WORDS)})s?\b'))
               AS n_abusive_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN tops USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       {_failure_count_sql(BASE_POLICY.fatal)} > 0 AS base_failed,
       {_failure_count_sql(CURRENT_POLICY.fatal)} = 0 AND {_failure_count_sql(CURRENT_POLICY.minor)} <= {CURRENT_POLICY.tolerated} AS kept,
       {CURRENT_POLICY.version} AS policy_version, {_FAILURE_BITS} AS failures,
       concat_ws(',', {_FAILED_NAMES}) AS failed_rules
FROM measured"""
