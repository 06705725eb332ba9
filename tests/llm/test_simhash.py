"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from folioflow.llm.components import find_connected_components
from folioflow.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from folioflow.llm.trie_join import TrieJoinConfig
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.build import create_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.settings import simulate_large_tables


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@given(st.text("aAbÉ \n\t\x0b\x1c ", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "join",
    [
        TrieJoinConfig(3),
        TrieJoinConfig(0),
        TrieJoinConfig(6),
        TrieJoinConfig(3, max_leaves=120),
    ],
    ids=str,
)
def test_trie_join_components_match_brute_force(spark, join):
    rng = random.Random(1)
    fingerprints = [0, -1, *(rng.getrandbits(64) for _ in range(6))]
    for _ in range(1_200):
        flipped_bits = rng.sample(range(64), rng.choice([1, 2, 3, 3, 3, 4, 4, 7]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [rng.getrandbits(9) << 36 for _ in range(200)]
    fingerprints = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}
    actual = collect_rows(
        join.spanning_links(create_df("fingerprint BIGINT", zip(fingerprints)))
    )
    expected = find_pairs_within_distance(fingerprints, join.max_distance)
    assert reference_connected_components(
        fingerprints, actual
    ) == reference_connected_components(fingerprints, expected)


def test_dense_cluster_produces_few_edges_per_fingerprint(spark):
    fingerprints_df = spark.range(2**12).toDF("fingerprint")
    assert TrieJoinConfig().spanning_links(fingerprints_df).count() < 4 * 2**12


def test_connected_components_with_long_chain_and_high_degree_node(spark):
    nodes = random.Random(2).sample(range(-500, 500), 24)
    edges = [
        *zip(nodes, nodes[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_200)),
        (7, 7),
    ]
    with simulate_large_tables(spark):
        roots = collect_rows(
            find_connected_components(create_df("a BIGINT, b BIGINT", edges))
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text, fingerprint, group) rows with progressively longer near-duplicates."""
    near_duplicates = [
        generate_text(seed, 600 + 3 * step) for seed in "abc" for step in range(12)
    ]
    rows = [
        *enumerate(
            [
                *near_duplicates,
                *[generate_text("hot")] * 40,
                generate_text("hot").replace("ba", "BA"),
            ],
            -5,
        )
    ]
    rows += make_edge_case_rows()
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    group_by_fingerprint = reference_connected_components(
        set(fingerprints), find_pairs_within_distance(set(fingerprints), 3)
    )
    assert len(set(group_by_fingerprint.values())) < len(group_by_fingerprint) - 5
    return [
        (*row, simhash, group_by_fingerprint[simhash])
        for row, simhash in zip(rows, fingerprints)
    ]


def get_sorted_doc_ids(corpus, group):
    ids = (doc_id for doc_id, _, _, doc_group in corpus if doc_group == group)
    return sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))


def test_near_duplicate_groups_match_reference(spark, corpus):
    expected = [
        (
            doc_id,
            f"{simhash:016x}",
            get_sorted_doc_ids(corpus, group)[0],
            len(get_sorted_doc_ids(corpus, group)),
        )
        for doc_id, _, simhash, group in corpus
    ]
    assert_same_rows(
        collect_rows(find_near_duplicate_groups(documents(row[:2] for row in corpus))),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs = documents(row[:2] for row in corpus)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        get_sorted_doc_ids(corpus, group)[:1] for group in {row[-1] for row in corpus}
    ]
    assert_same_rows(collect_rows(deduplicated_df.select("doc_id")), expected)
