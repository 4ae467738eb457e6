"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.salting import salted_join
from farelake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from `(node, parent)` edges, where `parent < node`.

    Returns one row per non-root node, with `parent` set to the root (smallest node) of its
    component. The number of iterations is logarithmic in component size. Each iteration is
    materialized to shared storage, and joins are salted because edges may be heavily skewed toward
    one node. The input is scanned several times, so pass a materialized DataFrame.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "stars")
    return edges


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the `(node, parent)` output of `connected_components` in memory within one task."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    non_root_mask = root != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[root[non_root_mask]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter("side = 0 AND links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("above")
    )
    joined = salted_join(edges, grandparents, ["parent"], ["node"], "left")
    return joined.select(
        "node", F.coalesce("above", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and connect its other parents to that parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.coalesce(F.nullif("parent", "least"), "node").alias("node")
    joined = salted_join(edges, min_parents, ["node"], ["parent"])
    return joined.select(child, F.col("least").alias("parent")).distinct()
