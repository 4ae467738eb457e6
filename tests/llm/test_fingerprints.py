"""Tests that compare fingerprint sketches with exact shingle sets."""

from __future__ import annotations

from operator import eq

import pytest
from pyspark.sql import functions as F

from farelake.llm.fingerprints import (
    as_text,
    containment,
    estimate_corpus_containment,
    fingerprint,
    merged,
    downsample_fingerprint,
    estimate_jaccard_similarity,
    with_fingerprint,
)
from farelake.llm.text import create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    generate_text,
    with_clashing_columns,
)


def pair_columns() -> tuple:
    return F.col("a"), F.col("b")


def fingerprint_pairs(spark, pairs, scale: int):
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    return pairs_df.select(
        *(fingerprint(F.col(c), scale=scale).alias(c) for c in pairs_df.columns)
    )


def shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def test_estimates_are_exact_at_scale_one(spark):
    pairs = [
        (generate_text(1), generate_text(1, 30) + " " + generate_text(2)),
        ("a b", "a b c"),
        ("x " * 50, "X\n" * 9),
    ]
    result_df = fingerprint_pairs(spark, pairs, 1).select(
        containment(*pair_columns()), estimate_jaccard_similarity(*pair_columns())
    )
    shingle_sets = [(shingles(a), shingles(b)) for a, b in pairs]
    assert_same_rows(
        result_df,
        [(len(a & b) / len(a), len(a & b) / len(a | b)) for a, b in shingle_sets],
    )


def test_containment_detects_passage_in_100x_longer_text(spark):
    book = f"{generate_text(1, 50_000)} {generate_text(2, 1000)} {generate_text(3, 50_000)}"
    pairs = [
        (generate_text(2, 1000), book),
        (generate_text(2, 2000), book),
        (generate_text(4, 1000), book),
    ]
    containment_df = fingerprint_pairs(spark, pairs, 8).select(
        containment(*pair_columns())
    )
    assert collect_rows(containment_df) == [(1,), (pytest.approx(0.5, abs=0.1),), (0,)]


def test_merged_and_downsampled_sketch_matches_direct_fingerprint(spark):
    words = generate_text(1, 2000).split()
    halves_df = fingerprint_pairs(
        spark, [(" ".join(words[:1004]), " ".join(words[1000:]))], 4
    )
    merged_sketch = downsample_fingerprint(merged(*pair_columns()), 16)
    direct_sketch = fingerprint(F.lit(" ".join(words)), scale=16)
    actual, expected = halves_df.select(
        merged_sketch["hashes"], direct_sketch["hashes"]
    ).first()
    assert actual == expected and len(actual) == pytest.approx(2000 / 16, rel=0.3)


def test_distinguishes_short_texts_with_no_sampled_hashes(spark):
    pairs = [(None, " "), ("cab", "CAB"), ("cab", "car"), ("", "car")]
    result_df = fingerprint_pairs(spark, pairs, 2**40).select(
        estimate_jaccard_similarity(*pair_columns()), eq(*map(as_text, pair_columns()))
    )
    assert collect_rows(result_df) == [(1, True), (1, True), (0, False), (0, False)]


def test_corpus_containment_edge_cases_and_fingerprinting_without_udf_or_shuffle(spark):
    docs_df = with_fingerprint(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)), scale=1
    )
    corpus_rows = [
        document(1, text)
        for text in ("one", generate_text(906, 32), generate_text(908), None)
    ]
    result_df = estimate_corpus_containment(
        docs_df, with_fingerprint(documents(spark, corpus_rows), scale=1)
    )
    expected = dict.fromkeys([None, *range(900, 908)], 0.0) | {
        903: 1.0,
        906: 0.5,
        907: 0.5,
    }
    assert_same_rows(result_df.select("doc_id", "containment"), expected.items())
    plan = docs_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    empty_df = with_fingerprint(documents(spark, []))
    assert estimate_corpus_containment(empty_df, empty_df).collect() == []
