"""Detect dispatch districts (zones with many trips between them) by maximising modularity.

This follows the Louvain method (Blondel et al., 2008): local moves of single zones alternate with
merges of whole communities until neither improves modularity. Each iteration computes every node's
best move with joins and aggregations, then applies many moves at once. Concurrent moves can cancel
out each other's gains, in which case the iteration is retried with fewer, down to the single best
move, whose gain is guaranteed. All of this uses exact integer arithmetic, so the result does not
depend on how the rows are partitioned.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.network.flows import (
    filter_interzone_trips,
    count_trips_by_route,
    to_bidirectional_edges,
)
from farelake.operators.sampling import uniform
from farelake.sources.dataset import read_clean_trips
from farelake.sources.scratch import materialize, materialize_with_metrics

# Fraction of nodes allowed to move per iteration. If all moved, neighbours would just swap places.
_MOVE_PROBABILITY = 0.7


def find_communities(trips: DataFrame, min_gain: float = 1e-5) -> DataFrame:
    """Group zones so that no single move or merge raises modularity by more than `min_gain`."""
    undirected = (
        to_bidirectional_edges(count_trips_by_route(filter_interzone_trips(trips)))
        .groupBy(F.col("zone").alias("node"), "neighbour")
        .agg(F.sum("trips").alias("trips"))
    )
    edges, metrics = materialize_with_metrics(undirected, "links", ends=F.sum("trips"))
    total_degree = metrics["ends"] or 0
    members = _optimise_modularity(
        edges, _init_singleton_communities(edges), total_degree, min_gain
    ) or _init_singleton_communities(edges)
    while True:
        contracted = materialize(_contract_graph(edges, members), "links")
        merged = _optimise_modularity(
            contracted, _init_singleton_communities(contracted), total_degree, min_gain
        )
        if merged is None:
            break
        relabelled = members.join(
            merged.toDF("community", "volume", "merged"), "community"
        )
        members = relabelled.selectExpr("node", "degree", "merged AS community")
        members = materialize(members, "members")
        refined = _optimise_modularity(edges, members, total_degree, min_gain)
        if refined is None:
            break
        members = refined

    community_ids = members.groupBy("community").agg(
        F.min("node").alias("community_id")
    )
    return members.join(community_ids, "community").select(
        F.col("node").alias("location_id"),
        F.col("degree").alias("trip_ends"),
        "community_id",
    )


@job
def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into districts based on trip flows rather than borough boundaries."""
    return find_communities(read_clean_trips(spark, data_dir))


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy("node").agg(F.sum("trips").alias("degree"))
    return degrees.withColumn("community", F.col("node"))


def _contract_graph(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Contract each community into one node. Trips within a community become a self-loop."""
    assignments = members.select("node", "community")
    labelled = edges.join(assignments, "node").join(
        assignments.toDF("neighbour", "far"), "neighbour"
    )
    endpoints = F.col("community").alias("node"), F.col("far").alias("neighbour")
    return labelled.groupBy(*endpoints).agg(F.sum("trips").alias("trips"))


def _optimise_modularity(
    edges: DataFrame, members: DataFrame, total_degree: int, min_gain: float
) -> DataFrame | None:
    """Move nodes until no move gains more than `min_gain`. Return None if none does initially."""
    best_moves, metrics = _evaluate_moves(edges, members, total_degree)
    move_probability = _MOVE_PROBABILITY
    for attempt in count():
        if (
            not metrics["rows"]
            or 2 * metrics["best"].gain <= min_gain * total_degree**2
        ):
            return best_moves.select(*members.columns) if attempt else None
        node = F.col("node")
        is_selected = (uniform(attempt, node) <= move_probability) | (
            node == metrics["best"].node
        )
        target = F.when(is_selected & (F.col("gain") > 0), F.col("target"))
        trial_members = best_moves.select(
            "node", "degree", F.coalesce(target, "community").alias("community")
        )
        trial_moves, trial_metrics = _evaluate_moves(edges, trial_members, total_degree)
        if trial_metrics["quality"] > metrics["quality"]:
            best_moves = trial_moves
            metrics = trial_metrics
            move_probability = min(2 * move_probability, _MOVE_PROBABILITY)
        else:
            move_probability /= 2


def _evaluate_moves(
    edges: DataFrame, members: DataFrame, total_degree: int
) -> tuple[DataFrame, dict]:
    """Materialize the `target` and `gain` of each node's best move and return them with metrics.

    A node's score for a community is the trips between the two minus those expected by chance,
    scaled by `total_degree`. The `quality` metric sums each node's score for its current community,
    which equals modularity up to a constant offset and scale factor.
    """
    volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
    assignments = members.join(volumes, "community")
    neighbours = assignments.selectExpr("node AS neighbour", "community", "volume")
    outgoing = (
        edges.filter("node != neighbour")
        .join(neighbours, "neighbour")
        .drop("neighbour")
    )
    candidates = (
        outgoing.unionByName(
            assignments.selectExpr("node", "0 AS trips", "community", "volume")
        )
        .groupBy("node", F.col("community").alias("target"), "volume")
        .agg(F.sum("trips").cast("decimal(18)").alias("trips"))
        .join(members, "node")
    )
    volume_without_node = "(volume - if(target = community, degree, 0))"
    score = F.expr(
        f"trips * {total_degree} - CAST(degree AS decimal(18)) * {volume_without_node}"
    ).alias("worth")
    nodes = candidates.groupBy("node", "degree", "community").agg(
        F.max(F.when(F.col("target") == F.col("community"), score)).alias("at_home"),
        F.max(F.struct(score, "target")).alias("best"),
    )
    return materialize_with_metrics(
        nodes.selectExpr(
            "* EXCEPT (best)", "best.target", "best.worth - at_home AS gain"
        ),
        "members",
        quality=F.sum("at_home"),
        best=F.max(F.struct("gain", "node")),
    )
