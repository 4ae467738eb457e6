"""Tests for the graph jobs, compared with dense-matrix reference implementations."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

from farelake.network.catchments import find_catchments
from farelake.network.communities import find_communities, zone_communities
from farelake.network.paths import find_fastest_paths, zone_fastest_paths
from farelake.network.rank import compute_pagerank, zone_flow_rank
from farelake.session import overridden
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.records import make_df, trip

ROUTES_SQL = "SELECT PULocationID, DOLocationID FROM routed_trips"
LEGS_SQL = """
    SELECT PULocationID, DOLocationID, median(minutes) FROM clean_trips
    WHERE PULocationID <> DOLocationID GROUP BY ALL HAVING count(*) >= 3
"""


def build_adjacency_matrix(edges: list[tuple]) -> tuple[list[int], np.ndarray]:
    """Return the sorted zones and a matrix of summed edge weights. Weights default to 1."""
    zones = sorted({zone for edge in edges for zone in edge[:2]})
    zone_index = {zone: index for index, zone in enumerate(zones)}
    weights = np.zeros((len(zones), len(zones)))
    for origin, destination, *weight in edges:
        weights[zone_index[origin], zone_index[destination]] += (
            weight[0] if weight else 1
        )
    return zones, weights


def reference_pagerank(routes: list[tuple], damping: float = 0.85) -> list[tuple]:
    zones, weights = build_adjacency_matrix(routes)
    transition = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition /= transition.sum(axis=1, keepdims=True)
    teleport = np.full(len(zones), (1 - damping) / len(zones))
    scores = np.linalg.solve(np.eye(len(zones)) - damping * transition.T, teleport)
    return list(
        zip(
            zones,
            weights.sum(axis=0).astype(int).tolist(),
            scores.tolist(),
            strict=True,
        )
    )


def reference_shortest_paths(edges: list[tuple]) -> list[tuple]:
    zones, weights = build_adjacency_matrix(edges)
    distances = np.where(weights > 0, weights, np.inf)
    for via in range(len(zones)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return [
        (
            zones[src],
            zones[dst],
            distances[src, dst].item(),
            weights[src, dst].item() or None,
        )
        for src, dst in np.argwhere(np.isfinite(distances))
        if src != dst
    ]


def verify_modularity(communities_df, routes: list[tuple]) -> float:
    """Assert that no single zone move or community merge improves modularity, and return it."""
    zones, weights = build_adjacency_matrix(
        [route for route in routes if route[0] != route[1]]
    )
    weights += weights.T
    ids, degrees, labels = map(
        np.array, zip(*sorted(collect_rows(communities_df)), strict=True)
    )
    assert (ids.tolist(), degrees.tolist()) == (zones, weights.sum(axis=1).tolist())
    assert all(label == ids[labels == label].min() for label in labels)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def compute_modularity(assignment: np.ndarray) -> float:
        return modularity_matrix[assignment[:, None] == assignment].sum()

    moves = [
        np.where(ids == zone, label, labels)
        for zone, label in product(ids, set(labels))
    ]
    merges = [
        np.where(labels == src, dst, labels)
        for src, dst in combinations(set(labels), 2)
    ]
    assert (
        max(map(compute_modularity, moves + merges))
        <= compute_modularity(labels) + 1e-5
    )
    return compute_modularity(labels)


def make_route_trips_df(spark, routes: list[tuple]):
    return make_df(spark, "trips", [trip(route=route) for route in routes])


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    assert_same_rows(
        zone_flow_rank(spark, data_dir),
        reference_pagerank(fetch_sql_rows(data_dir, ROUTES_SQL)),
    )


def test_pagerank_handles_dangling_nodes_and_closed_cycles(spark):
    routes = [(1, 2), (1, 2), (1, 1), (2, 3), (3, 1), (3, 4), (5, 1), (6, 7), (7, 6)]
    assert_same_rows(
        compute_pagerank(make_route_trips_df(spark, routes)), reference_pagerank(routes)
    )


def test_fastest_paths_match_floyd_warshall(spark, data_dir):
    assert_same_rows(
        zone_fastest_paths(spark, data_dir),
        reference_shortest_paths(fetch_sql_rows(data_dir, LEGS_SQL)),
    )


def test_fastest_paths_use_indirect_routes_and_exclude_unreachable_pairs(spark):
    edges = [
        (1, 2, 1.0),
        (2, 3, 1.5),
        (3, 4, 1.0),
        (1, 4, 9.0),
        (4, 1, 2.0),
        (4, 5, 1.0),
    ]
    edges.append((7, 8, 3.0))
    edges_df = spark.createDataFrame(
        edges, "origin_id long, destination_id long, minutes double"
    )
    assert_same_rows(find_fastest_paths(edges_df), reference_shortest_paths(edges))


def test_catchments_handle_long_chains_and_odd_cycles(spark):
    chain = {zone: zone + 1 for zone in range(1, 20)} | {20: 18}
    cycle = {30 + step: 30 + (step + 1) % 5 for step in range(5)}
    star = {40: 42, 41: 42, 42: None}
    edges = (chain | cycle | star).items()
    edges_df = spark.createDataFrame(edges, "zone long, main_destination long")
    assert_same_rows(
        find_catchments(edges_df),
        [
            (*edge, min(component), len(component))
            for component in (chain, cycle, star)
            for edge in component.items()
        ],
    )


def test_zone_communities_meet_modularity_threshold(spark, sample_dir):
    communities_df = zone_communities(spark, sample_dir)
    assert (
        verify_modularity(communities_df, fetch_sql_rows(sample_dir, ROUTES_SQL)) > 0.15
    )


def test_unstructured_graph_communities_are_locally_optimal_and_partition_independent(
    spark, awkward_dir
):
    communities_df = zone_communities(spark, awkward_dir)
    verify_modularity(communities_df, fetch_sql_rows(awkward_dir, ROUTES_SQL))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(
        spark, shuffle_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_same_rows(
            zone_communities(spark, awkward_dir), collect_rows(communities_df)
        )


def test_finds_well_separated_communities(spark):
    cliques = (range(0, 4), range(10, 14), range(20, 24))
    routes = [pair for clique in cliques for pair in combinations(clique, 2)] * 2
    routes += [(0, 10), (11, 21), (3, 3)]
    communities_df = find_communities(make_route_trips_df(spark, routes))
    verify_modularity(communities_df, routes)
    assert {(zone, label) for zone, _, label in collect_rows(communities_df)} == {
        (zone, clique[0]) for clique in cliques for zone in clique
    }
