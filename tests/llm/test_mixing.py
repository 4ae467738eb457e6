"""Tests for source mixing: target allocation, scheduling and block packing."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from farelake.llm import mixing
from farelake.llm.jobs import MIX_CONFIG, source_mix
from farelake.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_sources,
    schedule_blocks,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    tokenize_lowercase,
    generate_text,
    with_clashing_columns,
)

ROWS = [
    document(i, generate_text(i, 5 + i % 23), ("a", "a", "b", "c")[i % 4])
    for i in range(120)
]


def reference_capped_shares(
    total: float, weights: list[float], caps: list[float]
) -> list[float]:
    capped = set()
    while True:
        remaining = total - sum(caps[i] for i in capped)
        uncapped_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        shares = [
            caps[i] if i in capped else remaining * w / uncapped_weight
            for i, w in enumerate(weights)
        ]
        if not (over_cap := {i for i, share in enumerate(shares) if share > caps[i]}):
            return shares
        capped |= over_cap


def test_share_above_cap_is_redistributed():
    assert allocate_capped_shares(120, [3, 1, 2], [30, 100, 50]) == [30, 40, 50]
    assert allocate_capped_shares(120, [1, 0, 1], [10, 100, 0]) == [10, 0, 0]
    with pytest.raises(ValueError, match="weight"):
        allocate_capped_shares(1, [-1], [1])


def test_every_schedule_prefix_matches_target_proportions(spark):
    block_counts = [500, 0, 1, 170, 329]
    slots = sorted(collect_rows(schedule_blocks(spark, block_counts)))
    seen = [0] * len(block_counts)
    for prefix_length, (_, source, block) in enumerate(slots, 1):
        assert block == seen[source]
        seen[source] += 1
        assert all(
            abs(n - prefix_length * share / 1000) < 5
            for n, share in zip(seen, block_counts)
        )
    assert seen == block_counts


def test_blocks_are_full_and_do_not_reuse_words_within_epoch(spark):
    config = MixConfig({"a": 1, "b": 5}, budget=1.0, max_epochs=2.5, block_words=32)
    mixture = mix_sources(documents(spark, ROWS), config)
    slot_sizes = Counter()
    words_used = Counter()
    last_slots = {}
    for span in mixture.spans.orderBy("slot", "position").collect():
        assert (span.position, span.first_word) == (
            slot_sizes[span.slot],
            words_used[span[1], span.epoch],
        )
        slot_sizes[span.slot] += span.words
        words_used[span.document, span.epoch] += span.words
        assert words_used[span.document, span.epoch] <= span.size
        last_slots[span.document.source] = span.slot
    assert last_slots.keys() == {"a", "b"}
    assert {
        words for slot, words in slot_sizes.items() if slot not in last_slots.values()
    } == {32}
    assert abs(slot_sizes.total() - sum(len(row[1].split()) for row in ROWS)) <= 1


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, ROWS)
    config = MixConfig({"a": 1, "b": 1, "c": 1}, budget=0.5)
    baseline = sorted(collect_rows(mix_sources(docs, config).usage()))
    assert (
        sorted(collect_rows(mix_sources(docs.repartition(5), config).usage()))
        == baseline
    )
    assert (
        sorted(collect_rows(mix_sources(docs, replace(config, seed=1)).usage()))
        != baseline
    )


def assert_matches_mixture(usage: list) -> None:
    by_source = defaultdict(list)
    for row in usage:
        by_source[row.source].append(row)
    sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = [sum(row.size for row in by_source[source]) for source in sources]
    weights = [(3, 1, 2)[i % 3] for i in range(len(sources))]
    targets = reference_capped_shares(
        1.5 * sum(sizes), weights, [2 * size for size in sizes]
    )
    for source, size, target in zip(sources, sizes, targets):
        assert abs(sum(row.taken for row in by_source[source]) - target) <= 0.5
        for row in by_source[source]:
            assert (row.source_size, row.target) == (size, pytest.approx(target))
            assert row.taken <= 2 * row.size


def test_edge_case_rows_are_mixed_and_repeated_as_whole_documents(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    mixture = mix_sources(docs, MIX_CONFIG)
    usage = mixture.usage().collect()
    assert_matches_mixture(usage)
    sizes = [
        (row[0], len(tokenize_lowercase(row[1]))) for row in set(EDGE_CASE_DOCUMENTS)
    ]
    assert_same_rows([row[:2] for row in usage], sizes)
    mixed_df = mixture.documents()
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        [(row.doc_id, len(tokenize_lowercase(row.text))) for row in mixed_df.collect()],
        [
            row[:2]
            for row in usage
            if row.size
            for _ in range(int(row.taken / row.size + 0.5))
        ],
    )


def test_mixing_handles_empty_table_and_null_text(spark):
    assert mix_sources(documents(spark, []), MIX_CONFIG).usage().collect() == []
    null_text_mixture = mix_sources(documents(spark, [document(1, None)]), MIX_CONFIG)
    assert collect_rows(null_text_mixture.usage()) == [(1, 0, 0, 0.0, 0, "web")]


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        mix_sources(documents(spark, ROWS), MIX_CONFIG)


def test_sample_corpus_mix_meets_targets(spark, sample_dir):
    assert_matches_mixture(source_mix(spark, sample_dir).collect())
