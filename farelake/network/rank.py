"""PageRank over passenger flows.

Each power iteration joins the scores to the routes and sums by destination. Iterations run in
rounds, and each round starts from the weighted combination of the previous round's iterates that
minimises the residual (reduced rank extrapolation). This takes a few dozen iterations instead of
a hundred or more, and collects only aggregates such as the residuals' inner products to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.network.flows import count_trips_by_route, to_bidirectional_edges
from farelake.sources.dataset import read_routed_trips
from farelake.sources.scratch import materialize, materialize_with_metrics

_STEPS_PER_ROUND = 8
_SCORE_COLUMNS = [f"score_{step}" for step in range(_STEPS_PER_ROUND + 1)]


def compute_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute PageRank, the long-run fraction of time that a taxi spends in each zone.

    With probability `damping` the taxi follows a random trip out of its zone. Otherwise, and
    whenever the zone has no outgoing trips, it teleports to a random zone. Iteration stops once
    the relative L1 change in the scores over one step is at most `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = materialize(count_trips_by_route(trips), "routes")
    zones = materialize(_count_zone_traffic(edges), "zones")
    transitions = materialize(_build_transitions(edges, zones, damping), "moves")

    residuals = [
        F.col(next_col) - F.col(prev_col)
        for prev_col, next_col in pairwise(_SCORE_COLUMNS)
    ]
    metric_exprs = {
        "total": F.sum(_SCORE_COLUMNS[-1]),
        "change": F.sum(F.abs(residuals[-1])),
        "products": F.struct(
            *(F.sum(a * b) for a, b in combinations_with_replacement(residuals, 2))
        ),
    }
    scores = zones
    initial_score = F.lit(1.0)
    min_change = np.inf
    while True:
        iterates = _run_power_iterations(
            scores.select("zone", initial_score.alias(_SCORE_COLUMNS[0])), transitions
        )
        scores, metrics = materialize_with_metrics(iterates, "scores", **metric_exprs)
        if not metrics["rows"] or metrics["change"] <= tolerance * metrics["total"]:
            break
        # Plain power iteration always converges, so fall back to it if extrapolation did not help.
        initial_score = F.col(_SCORE_COLUMNS[-1])
        if metrics["change"] < damping * min_change:
            min_change = metrics["change"]
            initial_score = sum(
                F.col(name) * w
                for name, w in zip(
                    _SCORE_COLUMNS[1:],
                    _solve_extrapolation_weights(metrics["products"]),
                )
            )
    score = (F.col(_SCORE_COLUMNS[-1]) / metrics["total"]).alias("score")
    return zones.join(scores, "zone").select(
        F.col("zone").alias("location_id"), "arrivals", score
    )


@job
def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by their PageRank in the passenger flow graph."""
    return compute_pagerank(read_routed_trips(spark, data_dir))


def _count_zone_traffic(edges: DataFrame) -> DataFrame:
    outbound = F.col("outbound")
    trips = F.col("trips")
    return (
        to_bidirectional_edges(edges)
        .groupBy("zone")
        .agg(
            F.sum(F.when(outbound, 0).otherwise(trips)).alias("arrivals"),
            F.sum(F.when(outbound, trips).otherwise(0)).alias("departures"),
        )
    )


def _build_transitions(edges: DataFrame, zones: DataFrame, damping: float) -> DataFrame:
    """Compute each route's damped transition probability as `share`.

    Each zone also gets a self-loop with a null `share` to carry its earlier scores forward.
    """
    probability = (damping * F.col("trips") / F.col("departures")).alias("share")
    routes = edges.join(zones, F.col("origin") == F.col("zone"))
    self_loops = zones.select(
        "zone", F.col("zone").alias("destination"), F.lit(None).alias("share")
    )
    return routes.select("zone", "destination", probability).unionByName(self_loops)


def _run_power_iterations(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add one score column per power iteration.

    The teleport term is the same for every zone, so fixing it at 1 only scales the result.
    """
    for prev_col, next_col in pairwise(_SCORE_COLUMNS):
        previous_scores = [
            F.expr(f"max(if(share IS NULL, {name}, NULL)) AS {name}")
            for name in scores.columns[1:]
        ]
        next_score = F.expr(f"1 + coalesce(sum(share * {prev_col}), 0) AS {next_col}")
        by_destination = scores.join(transitions, "zone").groupBy(
            F.col("destination").alias("zone")
        )
        scores = by_destination.agg(*previous_scores, next_score)
    return scores


def _solve_extrapolation_weights(inner_products: tuple[float, ...]) -> list[float]:
    """Return weights that sum to one and minimise the norm of the weighted sum of residuals."""
    gram = np.zeros((_STEPS_PER_ROUND, _STEPS_PER_ROUND))
    gram[np.triu_indices(_STEPS_PER_ROUND)] = gram.T[
        np.triu_indices(_STEPS_PER_ROUND)
    ] = inner_products
    norms = np.sqrt(gram.diagonal())
    cosines = gram / np.outer(norms, norms) + 1e-13 * np.eye(_STEPS_PER_ROUND)
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
