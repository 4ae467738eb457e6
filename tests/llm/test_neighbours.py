"""Tests for the learned nearest-neighbour index against brute-force search."""

from __future__ import annotations

import math
from functools import reduce
from operator import add, mul

import numpy as np

from farelake.llm.jobs import nearest_embeddings, read_corpus_table
from farelake.llm.neighbours import IndexConfig, PartitionIndex
from farelake.llm.routing import partition_graph, build_knn_graph
from farelake.llm.text import create_local_dataframe
from tests.comparison import collect_rows
from tests.llm.corpus import with_clashing_columns


def embeddings(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(2)


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(16, 12))[np.arange(count) % 16] + rng.normal(
        0, 0.2, (count, 12)
    )


def brute_force(vectors: dict, query_ids, k: int) -> set[tuple]:
    neighbours = set()
    for query_id in query_ids:
        scores = {
            i: reduce(add, map(mul, vectors[query_id], v)) for i, v in vectors.items()
        }
        top_k = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        neighbours |= {
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_k, 1)
        }
    return neighbours


def recall(actual, expected: set[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with an exactly matching score."""
    pairs = [
        {(query_id, i, score) for query_id, _, i, score, *_ in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(expected)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = generate_clustered_vectors(800)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = build_knn_graph(points, 10)
    partition_ids = partition_graph(points, graph, 8)
    assert (
        90
        <= np.bincount(partition_ids).min()
        <= np.bincount(partition_ids).max()
        <= 110
    )
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.85


def test_clustered_vectors_are_fully_indexed_and_need_few_probes(spark):
    vectors = dict(enumerate(generate_clustered_vectors(2000).tolist()))
    df = embeddings(spark, vectors.items())
    index = PartitionIndex(df, IndexConfig(partitions=16, sample_size=640))
    calibration = index.calibrate(10)
    assert (
        index.rows.count() == 2000
        and calibration.probes <= 4
        and calibration.recall >= 0.95
    )
    neighbours_df = index.search(df.filter("vec_id % 21 = 0"), 10, calibration.probes)
    assert (
        recall(
            collect_rows(neighbours_df), brute_force(vectors, range(0, 2000, 21), 10)
        )
        >= 0.9
    )


def test_probing_all_partitions_is_exact_with_duplicate_vectors(spark):
    vectors = dict(enumerate(generate_clustered_vectors(200).tolist()))
    vectors |= dict.fromkeys(range(200, 300), vectors[0])
    df = embeddings(spark, vectors.items())
    index = PartitionIndex(df, IndexConfig(partitions=4, tile_rows=40, tile_queries=20))
    neighbours_df = index.search(df.filter("vec_id % 7 = 0"), 5, probes=4)
    assert sorted(collect_rows(neighbours_df)) == sorted(
        brute_force(vectors, range(0, 300, 7), 5)
    )


def test_search_probes_extra_partitions_to_return_k_neighbours(spark):
    df = embeddings(spark, enumerate(generate_clustered_vectors(128).tolist()))
    assert (
        PartitionIndex(df).search(df.filter("vec_id < 2"), 100, probes=1).count() == 200
    )


def test_invalid_vectors_are_excluded(spark):
    valid = {1: [1.0, 2.0], 2: [1.0, 2.0], 3: [-1.0], -4: [0.0, 1e-30, 3.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        *valid.items(),
        (1, [1.0, 2.0]),
        (3, [5.0]),
        (None, [1.0]),
        *enumerate(invalid, 10),
    ]
    df = with_clashing_columns(embeddings(spark, rows))
    index = PartitionIndex(df)
    neighbours_df = index.search(df, 20, index.calibrate(20).probes)
    assert sorted(collect_rows(neighbours_df)) == sorted(brute_force(valid, valid, 20))


def test_empty_index_returns_no_neighbours(spark):
    index = PartitionIndex(embeddings(spark, []))
    queries_df = embeddings(spark, [(1, [1.0, 2.0])])
    assert index.search(queries_df, 5, index.calibrate(5).probes).collect() == []


def test_recall_on_sample_embeddings(spark, sample_dir):
    df = read_corpus_table(spark, sample_dir, "embeddings")
    vectors = dict(df.select("vec_id", "embedding").collect())
    expected = brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)
    actual = collect_rows(nearest_embeddings(spark, sample_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
