from __future__ import annotations

import random

import numpy as np
import pytest

from afluente.llm import queries
from afluente.llm.bk_tree import BKForest
from afluente.llm.simhash import find_near_duplicates, find_hamming_edges
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.plans import get_executed_plan
from tests.llm.samples import (
    Doc,
    create_docs_df,
    build_edge_case_corpus,
    preserves_clashing_columns,
    read_sample,
)


def clustered_values(n: int) -> list[int]:
    """Generate signed 64-bit values, mostly by flipping one to five bits of a previously generated value."""
    rng, values = random.Random(1), [0, 2**64 - 1]
    while len(values) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(values) ^ flip_mask
        )
    return sorted({int.from_bytes(value.to_bytes(8), signed=True) for value in values})


def expected_groups(docs: list[Doc]) -> list[tuple]:
    fingerprints = [brute.fingerprint(doc.text) for doc in docs]
    rows = []
    for cluster in brute.cluster_by_hamming_distance(set(fingerprints), 3):
        members = [
            (doc.doc_id, value)
            for doc, value in zip(docs, fingerprints, strict=True)
            if value in cluster
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        rows += [
            (doc_id, f"{value:016x}", min_doc_id, len(members))
            for doc_id, value in members
        ]
    return rows


@pytest.mark.parametrize("radius", [0, 3, 9, 64])
def test_bk_forest_finds_exactly_the_bucket_values_within_radius(radius):
    values = clustered_values(300)
    forest = BKForest.build(np.array(values) % 3, np.array(values))
    probe_indices, node_indices = forest.search(
        np.array(values) % 4, np.array(values), radius
    )
    expected_pairs = [
        (a, b)
        for a in values
        for b in values
        if a % 4 == b % 3 and ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert (
        sorted(
            zip(
                np.array(values)[probe_indices].tolist(),
                forest.values[node_indices].tolist(),
                strict=True,
            )
        )
        == expected_pairs
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(("tree_nodes", "broadcast_bytes"), [(2048, 1 << 20), (64, 0)])
def test_hamming_edges_yield_same_connected_components_as_brute_force(
    spark, tree_nodes, broadcast_bytes
):
    values = clustered_values(1200)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges_df = find_hamming_edges(fingerprints_df, 3, tree_nodes, broadcast_bytes)
    assert ("BroadcastHashJoin" in get_executed_plan(edges_df)) == bool(broadcast_bytes)
    components = {value: frozenset([value]) for value in values}
    for a, b in edges_df.collect():
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    assert set(components.values()) == set(
        map(frozenset, brute.cluster_by_hamming_distance(set(values), 3))
    )


def test_keeps_one_document_per_cluster_on_edge_cases(spark):
    docs = build_edge_case_corpus()
    near_duplicates = find_near_duplicates(
        create_docs_df(spark, docs, "fingerprint", "leader")
    )
    expected = expected_groups(docs)
    assert_same_rows(near_duplicates.groups().collect(), expected)
    assert {row[0]: row[2] for row in expected}[310] == 300

    deduped_df = near_duplicates.kept_documents()
    rows = deduped_df.collect()
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, min_doc_id, _ in expected
        if doc_id == min_doc_id
    }
    assert preserves_clashing_columns(deduped_df, rows)
    assert_same_rows(
        [(row.doc_id, f"{brute.fingerprint(row.text):016x}") for row in rows],
        representatives,
    )


def test_empty_table(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).groups().collect() == []


def test_job_matches_brute_force(spark, corpus_dir):
    assert_same_rows(
        queries.simhash_dedup(spark, corpus_dir).collect(),
        expected_groups(read_sample(corpus_dir)),
    )
