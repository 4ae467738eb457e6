"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood
estimates of every order. An estimate's reliability depends on how often its context was seen, so
contexts are bucketed by frequency and each bucket has its own mixture weights. To fit them, some
training texts are held out ("deleted") from the counts, and expectation-maximisation finds the
weights that maximise the likelihood of those texts. The final model counts all training texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.llm.ngrams import (
    DELETED,
    KEPT,
    UNCOUNTED,
    TokenBlock,
    lookup_ngram_counts,
    map_blocks_with_counts,
    build_token_blocks,
)
from farelake.session import overridden, get_shuffle_partitions
from farelake.sources.scratch import materialize

# A bucket encodes the length of the longest observed context and the bit length of its count.
_BUCKETS_PER_CONTEXT = 64

# When fitting weights, estimates are quantised to a quarter of a bit and averaged per grid cell.
# This bounds the number of held-out rows per bucket, regardless of corpus size.
_STEPS_PER_BIT, _GRID = 4, 256

# The count lookups are by far the largest shuffle, and its files are not needed once the results
# are materialised.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_CELLS_SCHEMA = "bucket long, cell long, count long, sums array<double>"
_SCORES_SCHEMA = """
    held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double
"""


@dataclass(frozen=True)
class InterpolationConfig:
    """The n-gram `order` and the holdout rate (1 in `delete_one_in` texts) for fitting weights.

    `block_tokens` bounds per-task memory and does not affect the result.
    """

    order: int = 2
    delete_one_in: int = 10
    block_tokens: int = 1_500_000

    def __post_init__(self) -> None:
        if self.order not in (1, 2, 3) or self.delete_one_in < 2:
            raise ValueError(
                "the order must be 1, 2 or 3, and not every text can be deleted"
            )


@dataclass(frozen=True)
class _CorpusTotals:
    """Text and token totals for a set of n-gram counts, plus the full vocabulary size."""

    texts: int
    tokens: int
    types: int


def score_texts(
    docs: DataFrame,
    is_train: Column,
    config: InterpolationConfig = InterpolationConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train an n-gram model on the rows where `is_train` is true, and score every row.

    Tokens are the words, with A-Z lowercased, plus one end token. The result has the `key`;
    `held_out`; `n_tokens`; `n_known`, the tokens seen in training; `train_tokens`; `base_score`,
    the log10 unigram probability with add-0.5 smoothing; and `score`, the log10 model probability.

    Null text is treated as empty and has only the end token. Rows with duplicate or null ids are
    counted and returned like any other, and a null `is_train` is false. Unseen words share one
    vocabulary entry, so without training texts every score is 0. Other columns are ignored.
    """
    is_deleted = F.pmod(F.xxhash64(key, text), F.lit(config.delete_one_in)) == 0
    role = (
        F.when(is_train & is_deleted, DELETED).when(is_train, KEPT).otherwise(UNCOUNTED)
    )
    texts = docs.select(
        F.col(key).alias("id"),
        role.alias("role"),
        F.col(text).cast("binary").alias("text"),
    )
    blocks = materialize(build_token_blocks(texts, config.block_tokens), "token-blocks")
    sizes = np.zeros((3, 2), np.int64)
    totals_by_role = blocks.groupBy("role").agg(F.sum(F.size("ids")), F.sum("n_tokens"))
    for role, *size in totals_by_role.collect():
        sizes[role] = size

    n_tokens = int(sizes[:, 1].sum())
    n_shards = max(
        n_tokens // config.block_tokens, get_shuffle_partitions(docs.sparkSession)
    )
    with overridden(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        ngram_counts = materialize(
            lookup_ngram_counts(blocks, config.order, n_shards), "ngram-counts"
        )
    vocab_size = ngram_counts.filter("n = 1").agg(F.sum("n_types")).first()[0] or 0
    weights = _learn_weights(
        blocks,
        ngram_counts,
        config.order,
        _CorpusTotals(*sizes[KEPT].tolist(), vocab_size),
    )

    totals = _CorpusTotals(*(sizes[KEPT] + sizes[DELETED]).tolist(), vocab_size)
    schema = StructType(
        [texts.schema["id"], *StructType.fromDDL(_SCORES_SCHEMA)]
    ).toNullable()

    def compute_scores(block_row: pa.Table, block_counts: pa.Table) -> pa.Table:
        columns = _score_block(TokenBlock(block_row), block_counts, weights, totals)
        return pa.table([block_row["ids"][0].values, *columns], schema.names)

    return map_blocks_with_counts(
        blocks, ngram_counts, compute_scores, schema
    ).withColumnRenamed("id", key)


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation, weighting rows of `estimates` by `counts`.

    Each component gets a pseudocount of one, which keeps its weight above zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(1000):
        expected_counts = 1 + weights * ((counts / (estimates @ weights)) @ estimates)
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    return weights


def _estimate_ngram_probabilities(
    block: TokenBlock, counts: list[np.ndarray], totals: _CorpusTotals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for every order.

    Every word is followed by a token, so a context's count equals that of the shorter n-gram ending
    at the previous position. The start-of-text context occurs once per text.
    """
    buckets = np.zeros(len(counts[0]), np.int32)
    uniform = np.full(len(buckets), 1 / (totals.types + 1))
    estimates = [counts[0] / totals.tokens if totals.tokens else uniform]
    for length in range(1, len(counts)):
        context_counts = block.before(counts[length - 1], totals.texts)
        estimates.append(counts[length] / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts,
            length * _BUCKETS_PER_CONTEXT + np.frexp(context_counts)[1],
            buckets,
        )
    return buckets, estimates


def _learn_weights(
    blocks: DataFrame, ngram_counts: DataFrame, order: int, kept_totals: _CorpusTotals
) -> np.ndarray:
    """Fit the weights of the uniform distribution and each order, returning one row per bucket."""

    def aggregate_held_out(block_row: pa.Table, block_counts: pa.Table) -> pa.Table:
        block = TokenBlock(block_row)
        buckets, estimates = _estimate_ngram_probabilities(
            block, block.counts(block_counts, "kept", order), kept_totals
        )
        cells = np.ravel_multi_index(
            [buckets, *map(_quantize_probabilities, estimates)], [_GRID] * (order + 1)
        )
        cells, inverse, counts = np.unique(
            cells, return_inverse=True, return_counts=True
        )
        sums = np.column_stack(
            [np.bincount(inverse, estimate) for estimate in estimates]
        )
        columns = [cells // _GRID**order, cells, counts, list(sums)]
        return pa.table(columns, ["bucket", "cell", "count", "sums"])

    is_deleted = F.col("role") == DELETED
    partial_sums = map_blocks_with_counts(
        blocks.filter(is_deleted),
        ngram_counts.filter(is_deleted),
        aggregate_held_out,
        _CELLS_SCHEMA,
    )
    means = [
        F.expr(f"sum(sums[{n}]) / sum(count) AS estimate_{n}") for n in range(order)
    ]
    cells = partial_sums.groupBy("bucket", "cell").agg(
        F.sum("count").alias("count"), *means
    )
    fitted = cells.groupBy("bucket").applyInArrow(
        lambda rows: _fit_bucket(order, kept_totals.types, rows),
        "bucket long, weights array<double>",
    )
    bucket_weights = dict(fitted.collect())

    weights = np.zeros((order * _BUCKETS_PER_CONTEXT, order + 1))
    for bucket in range(len(weights)):
        n_components = _count_usable_components(bucket)
        candidates = [
            b for b in sorted(bucket_weights) if len(bucket_weights[b]) == n_components
        ]
        nearest = min(candidates, key=lambda b: abs(b - bucket), default=None)
        weights[bucket, :n_components] = bucket_weights.get(nearest, 1 / n_components)
    return weights


def _fit_bucket(order: int, vocab_size: int, cells: pa.Table) -> pa.Table:
    cells, bucket = cells.sort_by("cell"), cells["bucket"][0].as_py()
    means = [cells[f"estimate_{n}"].to_numpy() for n in range(order)]
    estimates = np.column_stack([np.full(len(cells), 1 / (vocab_size + 1)), *means])
    usable_estimates = estimates[:, : _count_usable_components(bucket)]
    weights = fit_mixture_weights(usable_estimates, cells["count"].to_numpy())
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _count_usable_components(bucket: int) -> int:
    """Count a bucket's components: uniform, unigram and one order per observed context word."""
    return 2 + bucket // _BUCKETS_PER_CONTEXT


def _quantize_probabilities(estimates: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.minimum(
            np.rint(-np.log2(estimates) * _STEPS_PER_BIT), _GRID - 1
        ).astype(np.int32)


def _score_block(
    block: TokenBlock,
    block_counts: pa.Table,
    weights: np.ndarray,
    totals: _CorpusTotals,
) -> list[np.ndarray]:
    counts = block.counts(block_counts, "counts", order=weights.shape[1] - 1)
    buckets, estimates = _estimate_ngram_probabilities(block, counts, totals)
    mixture_probs = weights[:, 0][buckets] / (totals.types + 1)
    for n, estimate in enumerate(estimates, 1):
        mixture_probs += weights[:, n][buckets] * estimate
    unigram_probs = (counts[0] + 0.5) / (totals.tokens + 0.5 * (totals.types + 1))
    return [
        np.full(len(block.starts), block.role == UNCOUNTED),
        np.diff(block.starts, append=len(mixture_probs)),
        np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
        np.full(len(block.starts), totals.tokens),
        np.add.reduceat(np.log10(unigram_probs), block.starts),
        np.add.reduceat(np.log10(mixture_probs), block.starts),
    ]
