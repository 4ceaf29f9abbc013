"""Hamming-distance self-join of 64-bit fingerprints.

Uses the generalised pigeonhole principle (Qin et al., 2018). Split the bits into m parts and assign
part i a threshold t[i] >= -1, with sum(t) = d - m + 1. Two fingerprints within Hamming distance d
then differ in at most t[i] bits of some part i. This holds for any such thresholds, so each
fingerprint uses its cheapest allocation: it skips parts where it has many neighbours and searches
a larger radius in the others. Cost estimates affect only performance, never which matches are
found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from forecourt.llm.batches import bounded_ranges, lengths_to_offsets, sum_over_batches
from forecourt.operators.skew import join_lookup

FINGERPRINT_BITS = 64

# Approximate cost of shuffling one probe, relative to verifying one candidate.
_PROBE_COST = 16
# Maximum cell width. Candidate counts are estimated from exact per-cell histograms, assuming that
# the cells are independent.
_CELL_BITS = 16
# Sampling one in this many fingerprints is enough to detect skewed buckets that need tiling.
_SIZE_PROBE = 16
_ROWS_PER_BATCH = 1 << 19


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    as_bytes = fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def _build_bitmask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [(total + part) // n_parts for part in range(n_parts)]


def part_count(size: int, max_distance: int) -> int:
    """Return the number of parts that minimises cost for `size` uniformly distributed fingerprints.

    The count stays below `max_distance` + 1, where there would be no threshold slack to allocate.
    """

    def estimate_cost(n_parts: int) -> float:
        allocations = zip(
            _split_evenly(FINGERPRINT_BITS, n_parts),
            _split_evenly(max_distance + 1, n_parts),
        )
        return sum(
            _hamming_ball_size(bits, n - 1) * (_PROBE_COST + size / 2**bits)
            for bits, n in allocations
        )

    return min(
        range(1, min(max_distance, FINGERPRINT_BITS) + 1), key=estimate_cost, default=1
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, size: int, n_parts: int
) -> list[list[int]]:
    """Group bits greedily by correlation, given their pairwise `cooccurrence` counts.

    This concentrates skew in a few parts, which can be skipped, and keeps the others selective.
    """
    means = np.diag(cooccurrence) / size
    stddevs = np.sqrt(means * (1 - means))
    scale = np.outer(stddevs, stddevs)
    correlation = np.abs(cooccurrence / size - np.outer(means, means)) / np.maximum(
        scale, 1e-12
    )
    correlation[np.ix_(stddevs == 0, stddevs == 0)] = 1
    remaining = list(range(FINGERPRINT_BITS))
    groups = []
    for width in _split_evenly(FINGERPRINT_BITS, n_parts):
        group = []
        while len(group) < width:
            group.append(
                remaining.pop(
                    correlation[np.ix_(remaining, group or remaining)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(sorted(group))
    return groups


def _split_into_cells(part: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / _CELL_BITS))


def _cell_values(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return bits[:, cell] @ (1 << np.arange(len(cell)))


def _distance_histograms(
    frequencies: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Return the fraction of fingerprints at each exact Hamming distance from each cell value."""
    values = np.arange(1 << width)
    histograms = np.zeros((max_distance + 1, len(values)), np.float32)
    histograms[0] = frequencies[values]
    for bit in range(width):
        histograms[1:] += histograms[:-1, values ^ (1 << bit)]
    return histograms


def find_optimal_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the valid thresholds with minimum total cost, by dynamic programming over the parts.

    `costs[part, threshold + 1, query]` covers thresholds up to the maximum distance. The result is
    indexed by part and query.
    """
    n_parts, n_levels, n_queries = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(n_levels)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    allocations = np.empty((n_parts, n_queries), np.int64)
    allocations[0] = n_levels - 1
    for part in range(n_parts - 1, 0, -1):
        allocations[part] = choices[part - 1][allocations[0], np.arange(n_queries)]
        allocations[0] -= allocations[part]
    return allocations - 1


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitioning and per-cell histograms. Takes a few megabytes regardless of corpus size."""

    size: int
    max_distance: int
    parts: list[list[int]]
    rings: list[list[np.ndarray]]

    @classmethod
    def fit(cls, fingerprints: DataFrame, size: int, max_distance: int) -> SearchPlan:
        """Compute bit correlations and then cell histograms over all `size` fingerprints."""

        def count_cooccurrences(values: pa.Array) -> np.ndarray:
            bits = _to_bit_matrix(values.to_numpy()).astype(np.float64)
            return bits.T @ bits

        size = max(size, 1)
        cooccurrence = sum_over_batches(
            fingerprints, count_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
        ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
        parts = group_correlated_bits(
            cooccurrence, size, part_count(size, max_distance)
        )
        cells = [cell for part in parts for cell in _split_into_cells(part)]

        def count_cell_values(values: pa.Array) -> np.ndarray:
            bits = _to_bit_matrix(values.to_numpy())
            bins = [
                _cell_values(bits, cell) + (i << _CELL_BITS)
                for i, cell in enumerate(cells)
            ]
            return np.bincount(np.concatenate(bins), minlength=len(cells) << _CELL_BITS)

        counts = sum_over_batches(
            fingerprints, count_cell_values, len(cells) << _CELL_BITS
        )
        frequencies = iter(counts.reshape(len(cells), -1) / size)
        histograms = [
            [
                _distance_histograms(next(frequencies), len(c), max_distance)
                for c in _split_into_cells(p)
            ]
            for p in parts
        ]
        return cls(size, max_distance, parts, histograms)

    def _costs(self, bits: np.ndarray, part: int) -> np.ndarray:
        """Estimate one part's probe and verification cost for each threshold, starting at -1."""
        radii = range(self.max_distance + 1)
        counts = np.zeros((len(radii), len(bits)))
        counts[0] = self.size
        for cell, histograms in zip(
            _split_into_cells(self.parts[part]), self.rings[part]
        ):
            fractions = histograms[:, _cell_values(bits, cell)]
            counts = np.stack(
                [(counts[: r + 1] * fractions[r::-1]).sum(axis=0) for r in radii]
            )
        n_probes = np.array(
            [[float(_hamming_ball_size(len(self.parts[part]), r))] for r in radii]
        )
        return np.vstack(
            [np.zeros(len(bits)), counts.cumsum(axis=0) + _PROBE_COST * n_probes]
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        bits = _to_bit_matrix(fingerprints)
        return find_optimal_thresholds(
            np.stack([self._costs(bits, p) for p in range(len(self.parts))])
        )

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each fingerprint, emit an index entry per part and a probe per bucket to search."""

        def build_batch(
            buckets: np.ndarray, values: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            probe_flags = np.full(len(values), is_probe)
            return pa.record_batch(
                {"bucket": buckets, "fingerprint": values, "probe": probe_flags}
            )

        for batch in batches:
            values = batch.column(0).to_numpy()
            for part, thresholds in zip(self.parts, self.thresholds(values)):
                buckets = values | ~_build_bitmask(part)
                yield build_batch(buckets, values, False)
                for distance in range(min(thresholds.max(initial=-1), len(part)) + 1):
                    masks = np.array(
                        [_build_bitmask(bits) for bits in combinations(part, distance)]
                    )
                    active = np.flatnonzero(thresholds >= distance)
                    for chunk in bounded_ranges(
                        np.full(len(active), len(masks)), _ROWS_PER_BATCH
                    ):
                        probe_buckets = (buckets[active[chunk], None] ^ masks).ravel()
                        yield build_batch(
                            probe_buckets,
                            values[active[chunk]].repeat(len(masks)),
                            True,
                        )


def _assign_tiles(
    fingerprints: DataFrame, plan: SearchPlan, tile_rows: int
) -> DataFrame:
    """Key entries by `tile`, splitting skewed buckets into a grid of probe and index salts."""
    schema = "bucket long, fingerprint long, probe boolean"
    sample = fingerprints.filter(pmod(F.hash("fingerprint"), lit(_SIZE_PROBE)) == 0)
    is_probe = col("probe")
    skewed_buckets = (
        sample.mapInArrow(plan.entries, schema)
        .groupBy("bucket")
        .agg(
            ceil(count_if(is_probe) * _SIZE_PROBE / tile_rows).alias("rows"),
            ceil(count_if(~is_probe) * _SIZE_PROBE / tile_rows).alias("columns"),
        )
        .filter("rows > 1 OR columns > 1")
    )
    entries = join_lookup(
        fingerprints.mapInArrow(plan.entries, schema), skewed_buckets, ["bucket"]
    )
    n_rows, n_columns = (greatest(name, lit(1)) for name in ("rows", "columns"))
    salt = pmod(xxhash64("fingerprint"), when(is_probe, n_rows).otherwise(n_columns))
    replica = explode(sequence(lit(0), when(is_probe, n_columns).otherwise(n_rows) - 1))
    tile = when(is_probe, xxhash64("bucket", salt, "across")).otherwise(
        xxhash64("bucket", "across", salt)
    )
    return entries.withColumn("across", replica).select(
        tile.alias("tile"), "probe", "fingerprint"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans two batches."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        tiles = batch.column("tile").to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield batch[:last_tile_start]
        remainder = [batch[last_tile_start:]]
    yield from remainder


def _build_spanning_edges(source: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Return edges linking the smallest node of each connected component to its other nodes."""
    nodes, edges = np.unique(np.stack([source, other]), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
    )


def _verify_candidates(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the smaller indexed fingerprints in its tile."""
    tiles, is_probe, values = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    indexed = values[~is_probe]
    probes = values[is_probe]
    starts = np.searchsorted(tiles[~is_probe], tiles[is_probe])
    counts = np.cumsum(~is_probe)[is_probe] - starts
    for chunk in bounded_ranges(counts, _ROWS_PER_BATCH):
        offsets = lengths_to_offsets(counts[chunk])
        queries = probes[chunk].repeat(counts[chunk])
        candidates = indexed[
            np.arange(offsets[-1])
            + (starts[chunk] - offsets[:-1]).repeat(counts[chunk])
        ]
        is_match = (
            np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
        )
        yield _build_spanning_edges(queries[is_match], candidates[is_match])


def build_hamming_edges(
    fingerprints: DataFrame, size: int, max_distance: int, tile_rows: int = 1024
) -> DataFrame:
    """Build edges (`high`, `low`) connecting all fingerprints within `max_distance` of each other.

    `fingerprints` must be materialised, with a `fingerprint` column of `size` distinct values.
    Buckets are split into tiles of about `tile_rows` rows per side, and each task returns a
    spanning forest of its verified pairs, so a large cluster of near-duplicates causes neither
    task skew nor an excessive number of edges.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield from _verify_candidates(batch, max_distance)

    entries = _assign_tiles(
        fingerprints, SearchPlan.fit(fingerprints, size, max_distance), tile_rows
    )
    sort_keys = "tile", "fingerprint", desc("probe")
    sorted_entries = entries.repartition("tile").sortWithinPartitions(*sort_keys)
    return sorted_entries.mapInArrow(verify_partition, "high long, low long")
