"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated once per epoch, and split into blocks with a
fixed word count. Slot `i` of the training order is assigned to the source whose cumulative weight
interval contains the `i`-th van der Corput point. A source's `r`-th slot gets its `r`-th block.
The target mix therefore holds in every contiguous range of slots, not just overall.

Rows are deduplicated on id, source and text. Null sources and ids are ordinary values, and null
text has no words. Results depend on the seed, never on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.text import (
    document_key,
    create_local_dataframe,
    temp_column_name,
    words,
)
from farelake.session import get_shuffle_partitions
from farelake.sources.scratch import materialize

# Weights by source, or a function mapping sources (sorted by code point, null last) to weights.
SourceWeights = (
    Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]
)

# One row per source is collected and broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 200_000

_RUNS_PER_PARTITION = 4


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. `budget` is a multiple of the total word count; missing weights are zero."""

    weights: SourceWeights
    budget: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.budget >= 0 and 0 < self.max_epochs < math.inf and self.block_words > 0
        ):
            raise ValueError(
                "the budget must not be negative, and epochs and blocks be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. No text is shuffled until `documents` is called.

    `spans` defines the training order. Each row maps `words` words of a `document` in an `epoch`,
    starting at `first_word`, to word offset `position` of the block in `slot`. All blocks are full
    except each source's last, which is truncated at the target.
    """

    spans: DataFrame
    _sizes: DataFrame
    _docs: DataFrame
    _identity: Column
    _key: str

    def usage(self) -> DataFrame:
        """Return each document's id, `size`, `source_size`, `target`, words `taken` and `source`."""
        words_used = self.spans.groupBy("document").agg(F.sum("words").alias("taken"))
        return self._sizes.join(words_used, "document", "left").select(
            F.col("document.id").alias(self._key),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "document.source",
        )

    def documents(self) -> DataFrame:
        """Return the untruncated input rows with all columns, once per epoch that uses them.

        A document that crosses its source's target is included if at least half of it is used.
        """
        key_col = temp_column_name()
        copies_col = temp_column_name()
        n_copies = F.round(F.sum("words") / F.max("size")).cast("int").alias(copies_col)
        copy_counts = self.spans.groupBy(F.col("document").alias(key_col)).agg(n_copies)
        joined = (
            self._docs.withColumn(key_col, self._identity)
            .dropDuplicates([key_col])
            .join(copy_counts, key_col)
        )
        repeated = joined.withColumn(
            copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
        )
        return repeated.drop(key_col, copies_col)


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Plan a mix in which each source contributes its target word count, rounded to an integer.

    An input with no rows or no words produces a plan with no spans.
    """
    spark = docs.sparkSession
    source_name = F.col(source).cast("string")
    doc_key = document_key(F.col(key), F.col(text)).withField("source", source_name)
    word_count = F.size(words(F.col(text))).cast("long")
    word_counts = docs.select(doc_key.alias("document"), word_count.alias("size"))
    doc_sizes = materialize(word_counts.distinct(), "document-sizes")

    names, source_sizes = _collect_source_sizes(doc_sizes)
    weights = config.weights
    weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    caps = [config.max_epochs * size for size in source_sizes]
    targets = allocate_capped_shares(config.budget * sum(source_sizes), weights, caps)
    quotas = [min(round(target), math.floor(cap)) for target, cap in zip(targets, caps)]
    allocations = create_local_dataframe(
        spark,
        zip(range(len(names)), names, source_sizes, targets, quotas),
        "source_no int, name string, source_size long, target double, quota long",
    )
    doc_sizes = doc_sizes.join(
        F.broadcast(allocations), F.col("document.source").eqNullSafe(F.col("name"))
    )

    slots = schedule_blocks(
        spark, [-(-quota // config.block_words) for quota in quotas]
    )
    spans = (
        _split_into_blocks(doc_sizes, config)
        .join(slots, ["source_no", "block"])
        .drop("source_no")
    )
    return MixPlan(spans, doc_sizes, docs, doc_key, key)


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate `total` by weight, proportionally redistributing any excess over a cap."""
    if len(weights) != len(caps) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("every source needs a finite weight that is not negative")
    active_indices = [i for i, weight in enumerate(weights) if weight]
    active_indices.sort(key=lambda i: caps[i] / weights[i])
    remaining_weights = list(accumulate(weights[i] for i in reversed(active_indices)))
    shares = [0.0] * len(caps)
    for i in active_indices:
        shares[i] = float(min(caps[i], total * weights[i] / remaining_weights.pop()))
        total = max(total - shares[i], 0)
    return shares


def schedule_blocks(spark: SparkSession, blocks: Sequence[int]) -> DataFrame:
    """Assign a `slot` to each (`source_no`, `block`) pair, given the block count per source.

    The first `2**k` van der Corput points are the multiples of `2**-k`. With at least as many
    points as blocks, every source therefore gets enough slots; surplus slots are skipped.
    """
    total = max(sum(blocks), 1)
    n_bits = max((total - 1).bit_length(), 1)
    active_sources = [source_no for source_no, count in enumerate(blocks) if count]
    boundaries = [
        -(-(cumsum << n_bits) // total)
        for cumsum in accumulate(blocks[i] for i in active_sources)
    ]
    shares = create_local_dataframe(
        spark,
        [
            (float(bucket), source_no, blocks[source_no])
            for bucket, source_no in enumerate(active_sources)
        ],
        "share double, source_no int, blocks long",
    )
    bit_reversed = F.conv(F.reverse(F.lpad(F.bin("slot"), n_bits, "0")), 2, 10).cast(
        "double"
    )
    points = spark.range(1 << n_bits).toDF("slot").withColumn("point", bit_reversed)
    bucketizer = Bucketizer(
        splits=[0, *(boundaries or [1]), math.inf], inputCol="point", outputCol="share"
    )
    assigned = bucketizer.transform(points).join(F.broadcast(shares), "share")
    run = F.shiftright("slot", max(n_bits - _compute_run_bits(spark), 0))
    ranked = _with_start_offset(assigned.withColumn("run", run), F.lit(1), ["slot"])
    return ranked.filter("start < blocks").selectExpr(
        "slot", "source_no", "start AS block"
    )


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    """Collect the source names (sorted by code point, null last) and their word counts."""
    rows = doc_sizes.groupBy("document.source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    rows.sort(key=lambda row: (row[0] is None, row[0] or ""))
    return [name for name, _ in rows], [size for _, size in rows]


def _split_into_blocks(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Split each source's shuffled epochs into blocks, up to its word quota."""
    last_epoch = F.expr("(quota - 1) DIV source_size")
    doc_epochs = doc_sizes.filter("size > 0 AND quota > 0").select(
        *("document", "size", "source_no", "quota"),
        F.explode(F.sequence(F.lit(0), last_epoch)).alias("epoch"),
    )
    run_bits = _compute_run_bits(doc_sizes.sparkSession)
    doc_epochs = doc_epochs.withColumn(
        "ticket", F.xxhash64(F.lit(config.seed), "epoch", "document")
    )
    run = F.shiftleft("epoch", run_bits) + F.shiftrightunsigned("ticket", 64 - run_bits)
    doc_offsets = _with_start_offset(
        doc_epochs.withColumn("run", run), F.col("size"), ["ticket", "document"]
    )

    block_size = config.block_words
    start = F.col("start")
    doc_offsets = doc_offsets.filter("start < quota").withColumn(
        "stop", F.least(start + F.col("size"), "quota")
    )
    block_ids = F.expr(f"sequence(start DIV {block_size}, (stop - 1) DIV {block_size})")
    block_start = F.col("block") * block_size
    span_start = F.greatest(start, block_start)
    span_end = F.least("stop", block_start + block_size)
    return doc_offsets.withColumn("block", F.explode(block_ids)).select(
        *("source_no", "block", "document", "size", "epoch"),
        (span_start - block_start).alias("position"),
        (span_start - start).alias("first_word"),
        (span_end - span_start).alias("words"),
    )


def _compute_run_bits(spark: SparkSession) -> int:
    return (_RUNS_PER_PARTITION * get_shuffle_partitions(spark) - 1).bit_length()


def _with_start_offset(
    rows: DataFrame, length: Column, order: Sequence[str]
) -> DataFrame:
    """Add `start`, the exclusive prefix sum of `length` per source, sorted by `run` then `order`.

    Each run is summed separately, so a large source is spread across all tasks.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    run_offset = F.sum("length").over(preceding.partitionBy("source_no").orderBy("run"))
    runs = rows.groupBy("source_no", "run").agg(F.sum(length).alias("length"))
    runs = runs.select("source_no", "run", F.zeroifnull(run_offset).alias("start"))
    offset_in_run = F.sum(length).over(
        preceding.partitionBy("source_no", "run").orderBy(*order)
    )
    start = F.col("start") + F.zeroifnull(offset_in_run)
    return rows.join(runs, ["source_no", "run"]).withColumn("start", start)
