"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderation provides positive (toxic) labels only. Given the class prior `prior`, the negative-class
risk can still be estimated as the risk of flagging unlabelled text minus `prior` times the risk of
flagging the positives. Overfitting drives this estimate below zero, in which case training takes
a gradient ascent step to correct it.

The classifier is linear in word and word-prefix features (cues). Weights are non-negative, so
padding with harmless text cannot mask a toxic passage. Only a text's top-ranked features are
summed, so incidental matches in a long text do not accumulate into a toxic score.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.descent import minimise_with_adam, sigmoid
from farelake.llm.text import map_texts, iter_arrow_slices
from farelake.sources.scratch import materialize

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS = range(3, 9)
_COUNT_FLUSH_THRESHOLD = 500_000
_WILSON_Z_SCORE = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    At most `cues_per_text` feature indices per sampled text are collected to the driver. Feature
    selection keeps the `max_cues` features most reliably associated with the positive examples.
    `penalty` is the elastic net strength, in units of positive examples. `dropout` is the fraction
    of features masked at each step, which prevents co-adaptation.
    """

    max_confirmed: int = 10_000
    max_unlabelled: int = 40_000
    max_cues: int = 50_000
    cues_per_text: int = 8
    penalty: float = 0.03
    dropout: float = 0.3
    steps: int = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model: `bias` is the baseline log-odds, `weights` is indexed by feature rank."""

    bias: float
    ranks: dict[str, int]
    weights: list[float]
    cues_per_text: int

    def strongest(self, text: str | None) -> list[int]:
        """Return the ranks of the text's top features. Used for both training and scoring."""
        matched_ranks = map(self.ranks.get, self.ranks.keys() & cues(text))
        return heapq.nsmallest(self.cues_per_text, matched_ranks)

    def score(self, text: str | None) -> float:
        """Return a score in [0, 1]. Null or empty text has no features and scores lowest."""
        return float(
            sigmoid(
                self.bias + sum(self.weights[rank] for rank in self.strongest(text))
            )
        )


def cues(text: str | None) -> set[str]:
    """Extract lowercase words and their prefixes, marking prefixes with a trailing hyphen."""
    words = set(_WORD_PATTERN.findall((text or "").lower()))
    return words | {
        f"{word[:n]}-" for n in _STEM_LENGTHS for word in words if len(word) > n
    }


def fit_toxicity(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model on `docs`, given confirmed toxic ids in `positives` and the class `prior`.

    The positive and unlabelled sets are sampled by id hash. Null ids are dropped and repeated ids
    are deduplicated. With no positive examples or a prior of 0, every text scores 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share, from 0 to 1")
    texts = docs.select(F.col(key).alias("id"), F.make_valid_utf8(text).alias("text"))
    sample = _sample_training_data(
        texts, positives.select(F.col(key).alias("id")), config
    )
    n_positive, n_texts = sample.agg(F.count_if("confirmed"), F.count("*")).first()
    if not n_positive or not prior:
        return ToxicityModel(-np.inf, {}, [], config.cues_per_text)

    top_features = _select_top_features(sample, n_positive / n_texts, config.max_cues)
    ranks = {feature: rank for rank, feature in enumerate(top_features)}
    initial_model = ToxicityModel(0.0, ranks, [0.0] * len(ranks), config.cues_per_text)
    feature_ranks = map_texts(
        F.col("text"), "array<int>", lambda: initial_model.strongest
    )
    encoded = sample.withColumn("cues", feature_ranks)
    table = encoded.drop("text").toArrow().sort_by("id")
    bias, weights = minimise_risk(
        table["cues"].combine_chunks(),
        table["confirmed"].to_numpy(),
        table["unlabelled"].to_numpy(),
        prior,
        config,
    )
    return replace(
        initial_model,
        bias=bias,
        weights=weights + initial_model.weights[len(weights) :],
    )


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add or replace `output` with each full text's score. Keeps all rows and does not shuffle."""
    return docs.withColumn(
        output, map_texts(F.col(text), "double", lambda: model.score)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, *, text: str = "text"
) -> DataFrame:
    """Return the rows that score below `threshold`, unmodified."""
    return docs.filter(
        map_texts(F.col(text), "double", lambda: model.score) < threshold
    )


def minimise_risk(
    features: pa.ListArray,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> tuple[float, list[float]]:
    """Return the bias and weights that minimise the non-negative risk under the logistic loss.

    `features` holds each text's feature indices. A text may be both positive and unlabelled.
    """
    feature_idx = features.flatten().to_numpy()
    row_idx = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
    n_features = feature_idx.max(initial=-1) + 1
    positive_weight = prior * is_positive / is_positive.sum()
    negative_weight = is_unlabelled / is_unlabelled.sum() - positive_weight
    penalty = config.penalty * prior / is_positive.sum()
    rng = np.random.default_rng(0)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        keep_mask = rng.random(len(feature_idx)) >= config.dropout
        logits = params[-1] + np.bincount(
            row_idx, params[feature_idx] * keep_mask, len(features)
        )
        logit_grad = negative_weight * sigmoid(logits)
        if negative_weight @ np.logaddexp(0, logits) < 0:
            logit_grad = -logit_grad
        else:
            logit_grad -= positive_weight * sigmoid(-logits)
        penalty_grad = penalty * (1 + params[:-1])
        return np.append(
            np.bincount(feature_idx, logit_grad[row_idx] * keep_mask, n_features)
            + penalty_grad,
            logit_grad.sum(),
        )

    lower_bounds = np.append(np.zeros(n_features), -np.inf)
    *weights, bias = minimise_with_adam(
        np.zeros(n_features + 1), compute_gradient, config.steps, 0.2, lower_bounds
    ).tolist()
    return bias, weights


def _sample_training_data(
    texts: DataFrame, positive_ids: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Materialize both training samples. Ids are sampled first, so only their texts are shuffled."""
    ids = texts.select("id").dropna().distinct()

    def sample_ids(candidates: DataFrame, limit: int, is_positive: bool) -> DataFrame:
        selected = candidates.orderBy(F.xxhash64(F.lit(is_positive), "id"), "id").limit(
            limit
        )
        return selected.withColumn("is_confirmed", F.lit(is_positive))

    sampled_positives = sample_ids(
        ids.join(positive_ids.distinct(), "id"), config.max_confirmed, True
    )
    sampled_ids = sampled_positives.unionByName(
        sample_ids(ids, config.max_unlabelled, False)
    )
    grouped = texts.join(F.broadcast(sampled_ids), "id").groupBy("id")
    return materialize(
        grouped.agg(
            F.min("text").alias("text"),
            F.bool_or("is_confirmed").alias("confirmed"),
            F.bool_or(~F.col("is_confirmed")).alias("unlabelled"),
        ),
        "toxicity-sample",
    )


def _select_top_features(sample: DataFrame, base_rate: float, limit: int) -> list[str]:
    """Return the top features by Wilson lower bound on their positive rate, if above `base_rate`."""
    partial_counts = sample.mapInArrow(
        _count_features, "cue string, confirmed boolean, texts long"
    )
    n_positive = F.zeroifnull(F.sum(F.when(F.col("confirmed"), F.col("texts"))))
    n_texts, z = F.sum("texts"), _WILSON_Z_SCORE
    margin = z * F.sqrt(n_positive * (n_texts - n_positive) / n_texts + z * z / 4)
    lower_bound = (n_positive + z * z / 2 - margin) / (n_texts + z * z)
    feature_stats = partial_counts.groupBy("cue").agg(
        n_positive.alias("hits"), lower_bound.alias("bound")
    )
    significant = feature_stats.filter(
        (F.col("hits") >= 2) & (F.col("bound") > base_rate)
    )
    return [row.cue for row in significant.orderBy(F.desc("bound"), "cue").take(limit)]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {False: Counter(), True: Counter()}

    def flush() -> Iterator[pa.RecordBatch]:
        for is_positive, counter in counts.items():
            if counter:
                columns = [
                    [*counter],
                    pa.repeat(is_positive, len(counter)),
                    [*counter.values()],
                ]
                yield pa.record_batch(columns, ["cue", "confirmed", "texts"])
            counter.clear()

    for chunk in (chunk for batch in batches for chunk in iter_arrow_slices(batch)):
        for text, is_positive in zip(
            chunk["text"].to_pylist(), chunk["confirmed"].to_pylist()
        ):
            counts[is_positive].update(cues(text))
        if sum(map(len, counts.values())) > _COUNT_FLUSH_THRESHOLD:
            yield from flush()
    yield from flush()
