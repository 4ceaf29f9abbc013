"""Filter, join and deduplicate documents by key, using bitmap prefilters to minimise shuffling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    xxhash64,
)

from forecourt.operators.skew import fits_broadcast, join_lookup
from forecourt.scratch import SizedTable
from forecourt.session import broadcast_limit

# Size of a broadcast row: a word index and its 64-bit word. Each extra bitmap adds 8 bytes.
_BYTES_PER_WORD = 32
_NUM_BITMAP_FILTERS = 4


def _max_bitmap_bits(df: DataFrame) -> int:
    return broadcast_limit(df.sparkSession) // _BYTES_PER_WORD * 64


def _split_by_bitmap(
    packed_df: DataFrame,
    lookup: SizedTable,
    keys: Sequence[str],
    sieves: int = _NUM_BITMAP_FILTERS,
) -> list[DataFrame]:
    """Split rows into definite non-matches and candidate matches against `lookup` on `keys`.

    As in a Bloom filter, a candidate must have its bit set in every bitmap. `sieves` is the number
    of bitmaps, each sized from the broadcast threshold rather than from the data.
    """
    word_index = pmod(xxhash64(*keys), lit(_max_bitmap_bits(packed_df) // 64))
    flags, is_candidate = [], lit(True)
    for seed in range(sieves):
        bit = pmod(xxhash64(lit(seed), *keys), lit(64)).cast("int")
        name = f"flags_{seed}"
        flags.append(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias(name)
        )
        is_candidate &= getbit(name, bit).eqNullSafe(1)
    bitmaps_df = lookup.frame.groupBy(word_index.alias("word")).agg(*flags)
    joined_df = packed_df.join(broadcast(bitmaps_df), word_index == col("word"), "left")
    return [
        joined_df.filter(c).select(*packed_df.columns)
        for c in (~is_candidate, is_candidate)
    ]


def without(
    packed_df: DataFrame, excluded: SizedTable, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose `keys` appear in `excluded`, using a null-safe anti join.

    If `excluded` is too large to broadcast, a bitmap that fits the threshold is broadcast instead.
    Only rows whose bit is set are shuffled for the exact join. The bitmap is skipped if it would
    be too saturated to reduce the shuffle.
    """
    anti_join = partial(
        join_lookup, lookup=excluded, keys=keys, how="anti", null_safe=True
    )
    if fits_broadcast(excluded) or excluded.rows >= _max_bitmap_bits(packed_df):
        return anti_join(packed_df)
    unmatched_df, candidates_df = _split_by_bitmap(packed_df, excluded, keys, sieves=1)
    return unmatched_df.union(anti_join(candidates_df))


def deduplicate_with_bitmap(
    packed_df: DataFrame, duplicate_keys: SizedTable, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, shuffling only rows that match a bitmap of `duplicate_keys`."""
    if duplicate_keys.rows >= _max_bitmap_bits(packed_df):
        return packed_df.dropDuplicates(list(keys))
    unique_df, candidates_df = _split_by_bitmap(packed_df, duplicate_keys, keys)
    return unique_df.union(candidates_df.dropDuplicates(list(keys)))


def prefilter_by_keys(
    rows: DataFrame, lookup: SizedTable, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose `keys` appear in `lookup`, possibly with false positives."""
    if lookup.rows >= _NUM_BITMAP_FILTERS * _max_bitmap_bits(rows):
        return rows
    _, candidates_df = _split_by_bitmap(rows, lookup, keys)
    return candidates_df


def left_join_with_bitmap(
    packed_df: DataFrame, lookup: SizedTable, keys: Sequence[str]
) -> DataFrame:
    """Left join to `lookup`, shuffling only rows that match a bitmap of its join keys."""
    if fits_broadcast(lookup) or lookup.rows >= _max_bitmap_bits(packed_df):
        return join_lookup(packed_df, lookup, keys)
    unmatched_df, candidates_df = _split_by_bitmap(packed_df, lookup, keys)
    return join_lookup(candidates_df, lookup, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )
