"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from farelake.llm.components import connected_components, find_local_components
from farelake.llm.jobs import read_corpus_table, simhash_groups
from farelake.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from farelake.llm.text import create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    tokenize_lowercase,
    generate_text,
    with_clashing_columns,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = tokenize_lowercase(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_component_roots(edges) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    parent = {}

    def find(node: int) -> int:
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        if low != high:
            parent[high] = low
    return {node: find(node) for node in parent}


def reference_groups(rows) -> list[tuple]:
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    roots = find_component_roots(
        reference_close_pairs([bits for _, bits in fingerprints], 2)
    )
    group_ids = {}
    for doc_id, bits in sorted(pair for pair in fingerprints if pair[0] is not None):
        group_ids.setdefault(roots.get(bits, bits), doc_id)
    return [
        (doc_id, bits, group_ids.get(roots.get(bits, bits)))
        for doc_id, bits in fingerprints
    ]


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 8), (1, 8), (2, 30), (3, 2048)]
)
def test_components_of_dense_fingerprint_clusters_match_brute_force(
    spark, distance, bucket_limit
):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(400):
            flipped_bits = rng.sample(
                range(64), rng.choice([1, 2, 2, 3, 3, 3, 4, 4, 4, 4, 4, 5])
            )
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    df = create_local_dataframe(
        spark, [(bits,) for bits in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges_df = link_fingerprints(
        df, SimHash(max_distance=distance, bucket_limit=bucket_limit)
    )
    assert find_component_roots(collect_rows(edges_df)) == find_component_roots(
        reference_close_pairs(fingerprints, distance)
    )


def test_every_two_bit_difference_has_a_chain_within_budget():
    simhash = SimHash()
    chains = simhash.chains(-1).view(np.uint64)
    for first_bit, second_bit in combinations(range(64), 2):
        distances = np.bitwise_count(
            chains & np.uint64(1 << first_bit | 1 << second_bit)
        )
        assert (distances <= simhash.budgets()).all(axis=1).any()


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 200))]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    assert dict(collect_rows(connected_components(edges_df))) == find_component_roots(
        edges
    )
    assert dict(
        zip(*find_local_components(*np.array(edges).T))
    ) == find_component_roots(edges)


def test_edge_case_rows_are_deduplicated_to_one_per_group(spark):
    long_text = generate_text(1, 3000)
    near_duplicates = [
        document(3, long_text),
        document(2, long_text + " more"),
        document(None, "  " + long_text),
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *near_duplicates, document(4, "ONE")]
    docs = with_clashing_columns(documents(spark, rows))
    expected = reference_groups(rows)
    assert_same_rows(
        find_near_duplicate_groups(docs),
        [(i, to_signed_int64(b), c) for i, b, c in expected],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        zip([2, 4, 900, 904, 905, 906, 907, 907, None]),
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    expected = reference_groups(
        read_corpus_table(spark, sample_dir, "documents").collect()
    )
    groups_df = simhash_groups(spark, sample_dir)
    assert_same_rows(
        groups_df,
        [(doc_id, f"{bits:016x}", group_id) for doc_id, bits, group_id in expected],
    )
