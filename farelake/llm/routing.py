"""Learned partition routing for nearest-neighbour search, trained on a bounded vector sample.

The sample's k-NN graph is split into balanced partitions with as few cut edges as possible, and a
softmax classifier generalizes those partitions to the whole vector space (Dong et al., 2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from farelake.llm.descent import minimise_with_adam

_ROW_BATCH_SIZE = 256
_REFINEMENT_ROUNDS = 30
_MAX_IMBALANCE = 1.1


@dataclass(frozen=True)
class PartitionRouter:
    """A linear classifier on vector direction, which alone determines inner-product ranking."""

    centre: np.ndarray
    weights: np.ndarray  # one column per partition; the last row is the bias

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_partitions: int, n_neighbours: int
    ) -> PartitionRouter:
        """Train a router to predict the partition distribution of a vector and its neighbours."""
        points = _l2_normalize(sample)
        graph = build_knn_graph(points, min(n_neighbours + 1, len(points)))
        labels = partition_graph(points, graph, n_partitions)
        soft_labels = np.eye(n_partitions, dtype=np.float32)[labels[graph]].mean(axis=1)
        centre = points.mean(axis=0)
        features = np.column_stack(
            [_l2_normalize(points - centre), np.ones(len(points), np.float32)]
        )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            logits = features @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            return features.T @ (
                exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels
            )

        initial_weights = np.zeros((features.shape[1], n_partitions), np.float32)
        return cls(
            centre,
            minimise_with_adam(initial_weights, compute_gradient, steps=100, rate=0.3),
        )

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        logits = (
            _l2_normalize(_l2_normalize(vectors) - self.centre) @ self.weights[:-1]
            + self.weights[-1]
        )
        return np.argsort(-logits, axis=1, kind="stable").astype(np.int32)


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's top `k` neighbours by inner product."""
    batches = np.array_split(points, -(-len(points) // _ROW_BATCH_SIZE))
    neighbours = [
        np.argpartition(batch @ points.T, -k)[:, -k:].copy() for batch in batches
    ]
    return np.concatenate(neighbours)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign nodes to partitions with a small edge cut and sizes at most 10% above the mean.

    Median bisection gives a balanced initial assignment. Nodes then move, highest gain first, to
    the partition they share the most edges with, provided it has capacity. Only half of the nodes
    may move in each round, to stop neighbours from oscillating between partitions.
    """
    labels = _bisect_at_median(points, n_partitions)
    nodes = np.arange(len(points))
    sizes = np.bincount(labels, minlength=n_partitions)
    max_size = max(_MAX_IMBALANCE * sizes.mean(), sizes.max())
    min_size = sizes.mean() / _MAX_IMBALANCE
    edges = np.array([np.repeat(nodes, graph.shape[1]), graph.ravel()])
    src, dst = np.hstack([edges, edges[::-1]])[:, np.tile(edges[0] != edges[1], 2)]
    rng = np.random.default_rng(0)
    for _ in range(_REFINEMENT_ROUNDS):
        edge_counts = np.bincount(
            src * n_partitions + labels[dst], minlength=len(nodes) * n_partitions
        )
        edge_counts = edge_counts.reshape(-1, n_partitions)
        best_labels = np.where(sizes + 1 <= max_size, edge_counts, -1).argmax(axis=1)
        gains = (edge_counts[nodes, best_labels] - edge_counts[nodes, labels]) * (
            rng.random(len(nodes)) < 0.5
        )
        for node in np.argsort(-gains, kind="stable")[: np.count_nonzero(gains > 0)]:
            if (
                sizes[best_labels[node]] + 1 <= max_size
                and sizes[labels[node]] - 1 >= min_size
            ):
                sizes[labels[node]] -= 1
                labels[node] = best_labels[node]
                sizes[labels[node]] += 1
    return labels


def _bisect_at_median(points: np.ndarray, n_partitions: int) -> np.ndarray:
    """Recursively bisect the points by their projection onto the first principal component."""
    labels = np.zeros(len(points), np.int64)
    if n_partitions > 1:
        centred = points - points.mean(axis=0)
        projection = centred @ centred[0]
        for _ in range(10):
            projection = centred @ _l2_normalize(projection @ centred)
        order = np.argsort(projection, kind="stable")
        n_left_partitions = n_partitions // 2
        left, right = np.split(order, [len(points) * n_left_partitions // n_partitions])
        labels[left] = _bisect_at_median(points[left], n_left_partitions)
        labels[right] = n_left_partitions + _bisect_at_median(
            points[right], n_partitions - n_left_partitions
        )
    return labels


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length without overflow or underflow. Zero vectors stay zero."""
    max_abs = np.abs(vectors).max(axis=-1, keepdims=True)
    scaled = (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=-1, keepdims=True), 1)
