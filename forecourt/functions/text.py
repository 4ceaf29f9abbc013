"""Text cleaning, normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    trim,
    when,
)

_WHITESPACE_PATTERN = r"[ \t\r\n]"


def is_blank(text: Column) -> Column:
    """Check whether text is empty or contains only spaces, tabs and line breaks."""
    may_be_blank = text < "!"
    return may_be_blank & text.rlike(rf"\A{_WHITESPACE_PATTERN}*+\z")


def clean_text(text: Column, width: int | None = None) -> Column:
    """Convert blank text to null and truncate the rest to `width` code points, without trimming."""
    return when(~is_blank(text), substring(text, 1, width) if width else text)


def fold(text: Column) -> Column:
    """Lowercase text, strip accents and normalize whitespace. Null becomes an empty string.

    Spark has no function for Unicode decomposition, so this calls the ICU library that it bundles
    for collations. The call uses reflection, so apply it to distinct names rather than every row.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"),
        lit("decompose"),
        coalesce(text, lit("")),
        lit(False),
    )
    normalized = lower(regexp_replace(decomposed, r"\p{Mn}+", ""))
    return trim(regexp_replace(normalized, f"{_WHITESPACE_PATTERN}+", " "))


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters, marks and numbers, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
