"""Tests for the distributed n-gram model against an in-memory reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.llm import packing
from farelake.llm.jobs import language_model_scores, read_corpus_table
from farelake.llm.language_model import (
    InterpolationConfig,
    fit_mixture_weights,
    score_texts,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    tokenize_lowercase,
    with_clashing_columns,
)


def generate_markov_text(seed: int) -> str:
    """Generate synthetic text in which each word has two likely successors."""
    rng, word, words = random.Random(seed), 0, []
    for _ in range(50):
        successor = (3 * word + rng.choice([1, 2])) % 200
        word = successor if rng.random() < 0.8 else len(words) * seed
        words.append(f"W{word}")
    return " ".join(words)


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [None] * (order - 1) + tokenize_lowercase(text) + [None]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts: list, order: int) -> None:
        grams = [
            gram[-n:]
            for t in texts
            for gram in ngrams(t, order)
            for n in range(1, order + 1)
        ]
        self.grams = Counter(grams)
        self.contexts = Counter(gram[:-1] for gram in grams)
        self.types = sum(len(gram) == 1 for gram in self.grams)

    def estimates(self, gram: tuple, vocab_size: int) -> tuple[tuple, list[float]]:
        seen = [
            gram[-n:] for n in range(1, len(gram) + 1) if self.contexts[gram[-n:-1]]
        ]
        bucket = len(seen), self.contexts[seen[-1][:-1]].bit_length() * (len(seen) > 1)
        return bucket, [
            1 / (vocab_size + 1),
            *(self.grams[g] / self.contexts[g[:-1]] for g in seen),
        ]

    def base(self, text: str | None) -> tuple:
        counts = [self.grams[gram] for gram in ngrams(text, 1)]
        total = self.contexts[()]
        score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (self.types + 1))) for c in counts
        )
        return len(counts), sum(c > 0 for c in counts), total, score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_deleted_interpolation(spark, order):
    docs = documents(spark, [document(i, generate_markov_text(i)) for i in range(300)])
    is_held_out = dict(
        docs.select("text", F.pmod(F.xxhash64("doc_id", "text"), 10) == 0).take(250)
    )
    full_model = ReferenceNgramModel(list(is_held_out), order)
    train_model = ReferenceNgramModel(
        [t for t in is_held_out if not is_held_out[t]], order
    )
    held_out = defaultdict(list)
    for gram in (
        gram
        for text in is_held_out
        if is_held_out[text]
        for gram in ngrams(text, order)
    ):
        bucket, estimates = train_model.estimates(gram, full_model.types)
        held_out[bucket].append(estimates)
    weights = {
        b: fit_mixture_weights(np.array(e), np.ones(len(e)))
        for b, e in held_out.items()
    }

    def log_probability(gram: tuple) -> float:
        bucket, estimates = full_model.estimates(gram, full_model.types)
        nearest = min(
            sorted(weights), key=lambda b: (b[0] != bucket[0], abs(b[1] - bucket[1]))
        )
        return math.log10(weights[nearest] @ estimates)

    scored_df = score_texts(
        docs, F.col("doc_id") < 250, InterpolationConfig(order, block_tokens=3000)
    )
    for row in scored_df.collect():
        expected = sum(
            map(log_probability, ngrams(generate_markov_text(row.doc_id), order))
        )
        assert row.score == pytest.approx(expected, rel=0.005)
        assert order == 1 or row.score > row.base_score


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    weights = fit_mixture_weights(components, 1e6 * components @ [0.25, 0.75])
    assert weights == pytest.approx([0.25, 0.75], abs=1e-4)


def test_edge_case_scores_are_independent_of_block_size(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    reference = ReferenceNgramModel(
        [text for i, text, *_ in EDGE_CASE_DOCUMENTS if i not in (904, None)], 1
    )
    small_block_rows, large_block_rows = (
        score_texts(
            docs, F.col("doc_id") != 904, InterpolationConfig(block_tokens=size)
        ).collect()
        for size in (10_000, 10**6)
    )
    expected = [
        (i, i in (904, None), *reference.base(text))
        for i, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([row[:-1] for row in small_block_rows], expected)
    assert_same_rows(small_block_rows, large_block_rows)
    assert all(-math.inf < row.score < 0 for row in small_block_rows)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted), min_size=2)
)
def test_packed_rows_round_trip_after_slicing_and_chunking(rows):
    values = np.array(sum(rows, []), np.uint64)
    lengths = np.array([*map(len, rows)])
    assert (packing.unpack(packing.pack(values)) == values).all()
    packed = packing.pack_sorted_rows(values, lengths)
    for chunks, expected in (
        ([packed[1:]], rows[1:]),
        ([packed[1:], packed], rows[1:] + rows),
    ):
        unpacked, sizes = packing.unpack_sorted_rows(pa.chunked_array(chunks))
        assert (unpacked.tolist(), sizes.tolist()) == (
            sum(expected, []),
            [*map(len, expected)],
        )


def test_scoring_handles_empty_training_set(spark):
    scored_df = score_texts(documents(spark, [document(1, "a b")]), F.lit(False))
    assert_same_rows(scored_df, [(1, True, 3, 0, 0, 0.0, 0.0)])
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []


def test_model_outperforms_unigram_baseline_on_sample_corpus(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    is_held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    reference = ReferenceNgramModel(
        [text for i, text in texts.items() if not is_held_out[i]], 1
    )
    rows = language_model_scores(spark, sample_dir).collect()
    expected = [(i, is_held_out[i], *reference.base(text)) for i, text in texts.items()]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
