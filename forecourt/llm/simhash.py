"""Near-duplicate detection with SimHash: fingerprint, cluster, and keep one document per cluster.

Fingerprints are deduplicated before comparison, and the search never shuffles document text.
`forecourt.llm.pigeonhole` builds the edges between distinct fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct

from forecourt.llm.batches import with_arrow_columns
from forecourt.llm.columns import (
    column,
    pack_rows,
    row_hash,
    text_or_empty,
    unpack_rows,
)
from forecourt.llm.pigeonhole import build_hamming_edges
from forecourt.llm.removal import without
from forecourt.operators.components import find_component_roots
from forecourt.operators.skew import join_lookup
from forecourt.scratch import materialize, write_and_measure

_SEED = 42
_SHINGLE_BATCH_SIZE = 65535
_ROW_KEY = ["id", "row_hash"]


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: a bitwise majority vote over the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text shorter than one shingle
    is treated as a single shingle; a text with no words hashes to 0. Tied bits are set to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _with_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batch(texts: pa.Array) -> list[list[int]]:
        return [[compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    return with_arrow_columns(
        df, hash_batch, [col("text").cast("binary")], "fingerprint long"
    )


@dataclass(frozen=True)
class SimHashDeduplicator:
    """Clusters documents by transitively linking fingerprints at most `max_distance` bits apart.

    Long texts are not truncated. Null, empty and blank texts have fingerprint 0 and are matched
    like any other. Rows with a null id are matched too, but one becomes the cluster representative
    only if every id in the cluster is null. Other columns, whatever their names, do not affect
    clustering. Empty input produces an empty result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    id_column: str = "doc_id"
    text_column: str = "text"

    def _pack(self, docs: DataFrame) -> DataFrame:
        text = text_or_empty(self.text_column)
        return pack_rows(
            docs, id=column(self.id_column), row_hash=row_hash(docs), text=text
        )

    def _with_leaders(self, packed: DataFrame) -> DataFrame:
        """Return each row's key, `fingerprint` and cluster `leader` key (null for singletons)."""
        hashed = _with_fingerprints(packed, self.shingle_words)
        hashed = materialize(hashed.select(*_ROW_KEY, "fingerprint"), "fingerprints")
        precedence = struct(isnull("id").alias("unnamed"), *_ROW_KEY)
        distinct = write_and_measure(
            hashed.groupBy("fingerprint").agg(
                F.min(precedence).alias("first"), count("*").alias("rows")
            )
        )
        fingerprints = distinct.frame.select("fingerprint")
        edges = build_hamming_edges(fingerprints, distinct.rows, self.max_distance)
        roots = find_component_roots(edges).toDF("fingerprint", "root")
        labeled = join_lookup(distinct.frame, roots, ["fingerprint"])
        labeled = materialize(
            labeled.withColumn("root", coalesce("root", "fingerprint")), "rooted"
        )
        clusters = labeled.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("rows").alias("members")
        )
        leaders = join_lookup(
            labeled, clusters.filter("members > 1").drop("members"), ["root"], "inner"
        )
        return join_lookup(
            hashed, leaders.select("fingerprint", "leader"), ["fingerprint"]
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, `fingerprint` and `component_id` (the lowest id in its cluster)."""
        projected = docs.select(column(self.id_column), column(self.text_column))
        return self._with_leaders(self._pack(projected)).select(
            col("id").alias(self.id_column),
            "fingerprint",
            coalesce("leader.id", "id").alias("component_id"),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Keep the full row with the lowest id in each cluster, breaking ties by lowest row hash.

        Exact duplicates of that row are removed too.
        """
        packed = self._pack(docs)
        members = self._with_leaders(packed).filter("leader IS NOT NULL")
        is_leader = expr("id <=> leader.id AND row_hash = leader.row_hash").alias(
            "leads"
        )
        duplicates = write_and_measure(
            members.groupBy(*_ROW_KEY, is_leader)
            .count()
            .filter("count > 1 OR NOT leads")
        )
        rows = packed.drop("text")
        deduplicated = without(rows, duplicates, _ROW_KEY)
        duplicate_leaders = write_and_measure(duplicates.frame.filter("leads"))
        if duplicate_leaders.rows:
            leader_rows = join_lookup(
                rows, duplicate_leaders, _ROW_KEY, "semi", null_safe=True
            )
            deduplicated = deduplicated.union(leader_rows.dropDuplicates(_ROW_KEY))
        return unpack_rows(deduplicated)
