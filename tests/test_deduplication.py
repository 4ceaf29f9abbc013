"""Tests for deduplicating ads and clustering ads for the same car."""

import random
import re
from itertools import pairwise

import pytest

from forecourt.operators.components import with_clusters
from forecourt.operators.dedup import (
    DuplicateKeysError,
    audit_duplicates,
    require_deduplicated,
)
from forecourt.plans.baselines import model_baseline
from forecourt.plans.deduplication import dedup_any_version
from forecourt.schemas import SHORT_COLUMNS
from tests.helpers import physical_plan, records, table_rows


@pytest.mark.parametrize("key", ["unique_id", "city"])
def test_dedup_any_version_keeps_one_intact_record_per_key(data, key):
    raw_by_id = {row["record_id"]: row for row in table_rows(data.dir, "raw_ads")}
    deduped_rows = records(dedup_any_version(*data, key=key))
    keys = [row[key] for row in deduped_rows]
    assert len(keys) == len(set(keys)) and set(keys) == {
        row[key] for row in raw_by_id.values()
    }
    for row in deduped_rows:
        assert row == {
            name: raw_by_id[row["record_id"]][name]
            for name in ("record_id", *SHORT_COLUMNS)
        }


def test_old_versions_and_long_text_columns_are_pruned_before_shuffle(sample):
    plan = physical_plan(model_baseline(*sample))
    assert re.search(
        r"Exchange hashpartitioning\(unique_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "content_chunk" not in plan


@pytest.mark.parametrize("kept", ["aab", "a"], ids=["doubled", "lost"])
def test_audit_detects_duplicate_or_missing_keys(spark, kept):
    def create_ids_df(letters):
        return spark.createDataFrame([(letter,) for letter in letters], "id string")

    audit = audit_duplicates(
        {"raw": create_ids_df("aabb"), "kept": create_ids_df(kept)}, "id"
    )
    with pytest.raises(DuplicateKeysError):
        require_deduplicated(audit, "kept")


def test_finds_connected_components_in_long_chains_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    pairs = [*pairwise(chain), *(rng.sample(range(60, 200), 2) for _ in range(90))]
    clusters = {node: {node} for node in range(200)}
    for src, dst in pairs:
        merged = clusters[src] | clusters[dst]
        clusters.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "high long, low long"
    )
    assert sorted(
        map(tuple, with_clusters(spark.range(200), "id", edges_df).collect())
    ) == [(node, min(cluster), len(cluster)) for node, cluster in clusters.items()]
