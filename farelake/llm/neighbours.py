"""Approximate maximum inner product search over learned partitions.

Each row is assigned to its most probable partition. A query probes its most probable partitions,
and their rows are reranked exactly. The probe count is calibrated against brute-force search to
reach a target recall. Rows and queries are cogrouped in tiles of bounded size, so a skewed
partition produces more tasks rather than a straggler.

Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
non-finite component. Rows are deduplicated by id, keeping the smallest vector. Vectors of unequal
length are zero-padded. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.routing import PartitionRouter
from farelake.llm.text import iter_arrow_slices
from farelake.sources.scratch import materialize

_MATCHES_SCHEMA = "query long, id long, score double, partition int"
_MIN_SAMPLES_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class IndexConfig:
    """Index size limits. `sample_size` and `trial_queries` vectors are collected to the driver."""

    partitions: int = 64
    sample_size: int = 8192
    graph_neighbours: int = 15
    trial_queries: int = 256
    tile_rows: int = 4096
    tile_queries: int = 2048


@dataclass(frozen=True)
class ProbePlan:
    """The number of partitions to probe per query, and the recall measured at that setting."""

    probes: int
    recall: float


class PartitionIndex:
    """An index of a table's valid vectors, their partitions and the router that assigned them."""

    def __init__(
        self,
        table: DataFrame,
        config: IndexConfig = IndexConfig(),
        *,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> None:
        self._indexing = config
        self._key = key
        self._vector = vector
        rows = materialize(_select_valid_vectors(table, key, vector), "vectors")
        self._width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
        sample = _to_matrix(
            _sample_rows(rows, config.sample_size, "fit")["vector"], self._width
        )
        n_partitions = min(
            config.partitions, max(len(sample) // _MIN_SAMPLES_PER_PARTITION, 1)
        )
        sample = sample if len(sample) else np.ones((1, 1))
        self._router = PartitionRouter.fit(
            sample, n_partitions, config.graph_neighbours
        )
        self._sizes = np.zeros(n_partitions, np.int64)
        self.rows = materialize(
            rows.withColumn("partition", self._visits(1, 0)[0]), "vector-index"
        )
        for partition, size in self.rows.groupBy("partition").count().collect():
            self._sizes[partition] = size

    def calibrate(self, k: int, target_recall: float = 0.95) -> ProbePlan:
        """Find the fewest probes that reach `target_recall` against brute force on sampled rows."""
        sample = _sample_rows(self.rows, self._indexing.trial_queries, "trial")
        dim = self._width
        ids = sample["id"].to_numpy()
        vectors = _to_matrix(sample["vector"], dim)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _rerank(
                    ids, vectors, pa.table(batch), k, skip_own=True
                ).to_batches()

        ground_truth = _select_top_k(
            self.rows.mapInArrow(search_brute_force, _MATCHES_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return ProbePlan(1, 1.0)
        partition_ranks = np.argsort(self._router.ranking(vectors), axis=1)
        probe_depths = partition_ranks[
            np.searchsorted(ids, ground_truth["query"]), ground_truth["partition"]
        ]
        recall_curve = np.bincount(probe_depths).cumsum() / len(ground_truth)
        probes = min(
            int(np.searchsorted(recall_curve, target_recall)) + 1, len(recall_curve)
        )
        return ProbePlan(probes, float(recall_curve[probes - 1]))

    def search(
        self, queries: DataFrame, k: int, probes: int, skip_own: bool = True
    ) -> DataFrame:
        """Return each query's top `k` neighbours: `query_id`, 1-based `rank`, id and exact `score`.

        Ties go to the smaller id. `skip_own` excludes the row with the query's id. A query probes
        more partitions until they hold over `k` rows, so it gets `k` results if enough rows exist.
        """
        dim, config = self._width, self._indexing
        routed = _select_valid_vectors(queries, self._key, self._vector)
        routed = materialize(
            routed.withColumn("visits", self._visits(probes, k + 1)), "queries"
        )
        query_probes = routed.select(
            "id", "vector", F.explode("visits").alias("partition")
        )
        query_counts = dict(query_probes.groupBy("partition").count().collect())
        n_bands = _lookup_by_partition(-(-self._sizes // config.tile_rows))
        n_groups = [
            -(-query_counts.get(p, 0) // config.tile_queries)
            for p in range(len(self._sizes))
        ]
        n_groups = _lookup_by_partition(np.array(n_groups))

        def rerank_tile(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
            vectors = _to_matrix(query_rows["vector"], dim)
            return _rerank(
                query_rows["id"].to_numpy(), vectors, index_rows, k, skip_own
            )

        tile_keys = ("partition", "band", "group")
        salted_queries = query_probes.filter(n_bands > 0).withColumn(
            "group", _hash_salt(n_groups)
        )
        salted_queries = salted_queries.withColumn(
            "band", _explode_salts(n_bands)
        ).groupBy(*tile_keys)
        salted_rows = self.rows.filter(n_groups > 0).withColumn(
            "band", _hash_salt(n_bands)
        )
        salted_rows = salted_rows.withColumn("group", _explode_salts(n_groups)).groupBy(
            *tile_keys
        )
        neighbours = _select_top_k(
            salted_queries.cogroup(salted_rows).applyInArrow(
                rerank_tile, _MATCHES_SCHEMA
            ),
            k,
        )
        return neighbours.select(
            F.col("query").alias("query_id"),
            "rank",
            F.col("id").alias(self._key),
            "score",
        )

    def _visits(self, probes: int, min_rows: int) -> Column:
        """Return each vector's top `probes` partitions, or more if needed to cover `min_rows`."""
        router = self._router
        dim = self._width
        sizes = self._sizes

        def select_partitions(vectors: pa.Array) -> pa.Array:
            probe_lists = []
            for batch in iter_arrow_slices(vectors):
                ranking = router.ranking(_to_matrix(batch, dim))
                cutoffs = (sizes[ranking].cumsum(axis=1) < min_rows).sum(axis=1)
                probe_lists += [
                    row[: max(probes, n + 1)].copy() for row, n in zip(ranking, cutoffs)
                ]
            return pa.array(probe_lists, pa.list_(pa.int32()))

        return F.arrow_udf(select_partitions, "array<int>")("vector")


def _select_valid_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    rows = table.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return rows.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_rows(df: DataFrame, limit: int, salt: str) -> pa.Table:
    """Collect a deterministic sample of at most `limit` rows, sorted by id."""
    sampled_ids = (
        df.select("id").orderBy(F.xxhash64(F.lit(salt), "id"), "id").limit(limit)
    )
    return df.join(F.broadcast(sampled_ids), "id").toArrow().sort_by("id")


def _lookup_by_partition(values: np.ndarray) -> Column:
    return F.lit(values.astype(np.int32))[F.col("partition")]


def _hash_salt(n_salts: Column) -> Column:
    return F.pmod(F.hash("id"), n_salts)


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded or truncated to the index dimension.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _rerank(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: pa.Table,
    k: int,
    skip_own: bool,
) -> pa.Table:
    """Return the top `k` candidates for each query by inner product.

    Rounding in a matrix product varies by position, which would break ties arbitrarily. The product
    is only used to build a shortlist, whose scores are then recomputed component by component.
    """
    ids = candidates["id"].to_numpy()
    vectors = _to_matrix(candidates["vector"], queries.shape[1])
    components = np.ascontiguousarray(vectors.T)
    max_abs = np.abs(vectors).max(axis=0, initial=0)
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    k = min(k, len(candidates))
    for start in range(0, len(queries) if k else 0, _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        batch = queries[batch_slice]
        batch_ids = query_ids[batch_slice]
        approx_scores = batch @ vectors.T
        is_eligible = (batch_ids[:, None] != ids) | (not skip_own)
        kth_score = np.partition(np.where(is_eligible, approx_scores, -np.inf), -k)[
            :, -k
        ]
        threshold = kth_score - 1e-12 * (np.abs(batch) @ max_abs)
        query, row = np.nonzero(is_eligible & (approx_scores >= threshold[:, None]))
        scores = np.zeros(len(query))
        for query_component, row_component in zip(batch.T, components):
            scores += query_component[query] * row_component[row]
        order = np.lexsort((ids[row], -scores, query))
        top_k = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
        matches.append((batch_ids[query[top_k]], row[top_k], scores[top_k]))
    query, row, scores = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "query": query,
            "id": ids[row],
            "score": scores,
            "partition": candidates["partition"].take(row),
        }
    )
