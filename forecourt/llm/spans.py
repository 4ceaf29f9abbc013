"""Find and replace text spans using built-in Spark functions.

A span is a struct with zero-based `start` (inclusive) and `end` (exclusive) offsets. No expression
here is quadratic in the text length, regardless of the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_prepend,
    call_function,
    concat,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from forecourt.llm.columns import let

_BLOCK_SIZE = 512


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative numbers with a Hillis-Steele scan."""
    steps = sequence(lit(0), log2(greatest(size(numbers), lit(1))).cast("int"))

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda n, i: when(i < offset, n).otherwise(combine(n, acc[i - offset]))
        )

    return aggregate(steps, numbers, scan_step)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as code point spans with the matched `value`."""

    def build_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(
            let(strides, lambda lengths: running(lengths, operator.add)),
            values,
            lambda end, value: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches,
        lambda values: when(size(values) > 0, build_spans(values)).otherwise(array()),
    )


def _map_with_covered_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to each span (sorted by start) and the maximum `end` of the preceding spans."""
    max_ends = running(transform(spans, lambda span: span["end"]), greatest)
    return zip_with(spans, F.slice(array_prepend(max_ends, 0), 1, size(spans)), func)


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans must be sorted by start."""
    added_lengths = _map_with_covered_end(
        spans,
        lambda span, max_end: greatest(span["end"], max_end)
        - greatest(span["start"], max_end),
    )
    return aggregate(
        added_lengths, lit(0).cast("long"), lambda total, length: total + length
    )


def split_into_blocks(text: Column) -> Column:
    """Split text into blocks for `slice_blocks`, as Spark's `substring` rescans from the start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)


def slice_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the substring from `start` to `end`, or an empty string if `end <= start`."""
    first, last = (
        (offset / _BLOCK_SIZE).cast("int") for offset in (start, greatest(start, end))
    )
    block_text = array_join(
        transform(sequence(first, last), lambda i: get(blocks, i)), ""
    )
    return substr(block_text, start % _BLOCK_SIZE + 1, greatest(end - start, lit(0)))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with `replacement(span, length)`. Spans must be sorted by start.

    For overlapping spans, `length` excludes positions covered by earlier spans. A span that is
    already fully covered is skipped.
    """

    def rebuild(blocks: Column) -> Column:
        def build_segment(span: Column, max_end: Column) -> Column:
            length = span["end"] - greatest(span["start"], max_end)
            prefix = slice_blocks(blocks, max_end, span["start"])
            return when(length > 0, concat(prefix, replacement(span, length)))

        last_end = array_max(transform(spans, lambda span: span["end"]))
        suffix = slice_blocks(blocks, last_end, size(blocks) * _BLOCK_SIZE)
        return concat(
            array_join(_map_with_covered_end(spans, build_segment), ""), suffix
        )

    return when(size(spans) > 0, let(split_into_blocks(text), rebuild)).otherwise(text)
