import itertools
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from forecourt.llm import pigeonhole, queries
from forecourt.llm.simhash import SimHashDeduplicator, compute_simhash
from forecourt.session import HOT_KEY_ROWS
from tests.helpers import isolated_session
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def near_pairs(values, max_distance):
    unsigned = np.array(values).astype(np.uint64)
    return zip(
        *np.nonzero(
            np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance)
        )
    )


def skewed_fingerprints():
    """Generate a dense cluster plus chains with steps at and around the Hamming threshold.

    A third of the chains share 24 bits to create skew.
    """
    rng, values = random.Random(5), set()

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    for shared_mask in [0, 0, 0xFFFFFF << 20] * 60:
        value = rng.getrandbits(64) | shared_mask
        for _ in range(8):
            values.add(
                value := flip_bits(value, rng.choice([1, 3, 3, 4, 6])) | shared_mask
            )
    values |= {
        flip_bits(1 << 63, rng.randint(0, 5), range(0, 64, 4)) for _ in range(900)
    }
    return np.array(sorted(values), np.uint64).view(np.int64)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "a b c d", generate_text(1, 66000)], ids=len
)
def test_fingerprints_match_reference(text):
    assert compute_simhash(text.encode()) % 2**64 == reference_fingerprint(text)


def test_optimal_thresholds_match_brute_force_minimum_cost():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    valid = [
        t for t in itertools.product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]
    for query, thresholds in enumerate(pigeonhole.find_optimal_thresholds(costs).T):
        total_costs = {t: costs[range(3), np.add(t, 1), query].sum() for t in valid}
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_larger_corpora_get_fewer_and_wider_parts():
    assert [
        pigeonhole.part_count(size, 3) for size in (10**4, 10**7, 10**10)
    ] == [3, 3, 2]


def test_plan_groups_correlated_bits_and_skips_that_part_for_hot_keys(spark):
    values = np.random.default_rng(1).integers(0, 2**63, 9000)
    correlated_bits = list(range(0, 63, 3))
    values[:3000] |= sum(1 << bit for bit in correlated_bits)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    plan = pigeonhole.SearchPlan.fit(fingerprints_df, len(values), 3)
    thresholds = plan.thresholds(values)
    assert (thresholds[plan.parts.index(correlated_bits), :3000] == -1).all()
    assert len({*map(tuple, thresholds.T)}) > 2
    assert (thresholds.sum(axis=0) == 3 - len(plan.parts) + 1).all()


@pytest.mark.parametrize("distance, parts", [(3, 4), (3, 2), (5, 3), (0, 1)])
def test_small_tiles_preserve_connected_components(
    cramped, monkeypatch, distance, parts
):
    monkeypatch.setattr(pigeonhole, "part_count", lambda *_: parts)
    values = skewed_fingerprints()
    fingerprints_df = cramped.createDataFrame(pa.table({"fingerprint": values}))
    edges = pigeonhole.build_hamming_edges(
        fingerprints_df, len(values), distance, tile_rows=32
    ).collect()
    expected = [(values[a], values[b]) for a, b in near_pairs(values, distance)]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected)


def test_sample_components_match_all_pairs_comparison(sample, sample_documents):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in sample_documents
    }
    ids = list(fingerprints)
    pairs = near_pairs(np.array(list(fingerprints.values()), np.uint64), 3)
    components = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in pairs]
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(ids)
    ]
    assert sorted(queries.simhash_components(*sample).collect()) == expected


@pytest.mark.parametrize("broadcast_limit", ["-1", "500"])
def test_keeps_one_row_per_component_with_null_and_duplicate_ids(
    spark, broadcast_limit
):
    conf = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit, HOT_KEY_ROWS: "10"}
    session = isolated_session(spark, conf)
    long_text = generate_text(1, 30000)
    hot_text = generate_text(2, 80)
    null_id_text = generate_text(3, 80)
    rows = [
        (7, long_text),
        (5, long_text + " more"),
        (None, long_text.upper()),
        (3, hot_text),
        (3, hot_text),
    ]
    rows += [
        (9, None),
        (8, ""),
        (None, null_id_text),
        (None, null_id_text),
        *[(20 + n, hot_text) for n in range(40)],
    ]
    ids, texts = zip(*rows)
    deduplicated = collect_sorted(
        SimHashDeduplicator().keep_one(
            with_conflicting_columns(documents(session, texts, ids))
        )
    )
    expected = [(None, null_id_text), (3, hot_text), (5, long_text + " more"), (8, "")]
    assert [(row["doc_id"], row["text"]) for row in deduplicated] == expected
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_has_no_components(spark):
    assert SimHashDeduplicator().components(documents(spark, [])).collect() == []
