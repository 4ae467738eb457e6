"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonring filtering.

The bits are split into `m` segments arranged in a ring. If two fingerprints differ in at most
`d` bits, then some segment starts a chain whose first `l` segments, for every `l`, differ in at
most `l * d / m` bits (Qin and Xiao, 2018). The chain head, the prefix with a distance threshold of
zero, is used as the bucket key. Within a bucket the rest of the chain prunes candidate pairs
before the full Hamming distance check.

Fingerprints are deduplicated before the search. Oversized buckets are split by the same rule before
comparison, using the bits that vary among their members as a new ring. No matches are lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.components import connected_components, find_local_components
from farelake.llm.text import (
    document_key,
    split_lowercase_words,
    map_values,
    iter_arrow_slices,
    temp_column_name,
)
from farelake.operators.salting import salted_join
from farelake.sources.scratch import materialize

_ALL_BITS = -1
_BUCKET_KEYS = ("ring", "start", "head")
_HASH_BATCH_SIZE = 65_536


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. `bucket_limit` affects performance, not results."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    bucket_limit: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 7:
            raise ValueError(
                "a shingle needs a word, and the distance must be 0 to 7 bits"
            )

    @property
    def segments(self) -> int:
        """The minimum number of segments for which a chain head spans two segments."""
        return 2 * self.max_distance + 1

    def of_text(self, text: bytes | None) -> int:
        """Compute the signed fingerprint, setting each bit set in over half the shingle hashes."""
        words = split_lowercase_words(text)
        shingles = zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)
        )
        hashes = np.fromiter(digests, np.uint64)
        bit_counts = np.zeros(64, np.int64)
        for offset in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[offset : offset + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])

    def of_column(self, text: Column) -> Column:
        """Apply `of_text` to every value in a text column."""
        return map_values(text.cast("binary"), "long", lambda: self.of_text)

    def budgets(self) -> list[int]:
        """Return the Hamming distance thresholds for chain prefixes of 1, 2, ... segments."""
        return [
            (n + 1) * self.max_distance // self.segments for n in range(self.segments)
        ]

    def chains(self, ring: int) -> np.ndarray:
        """Return the chain prefix bitmasks for each starting segment of the bits in `ring`."""
        bits = [1 << bit for bit in range(64) if ring >> bit & 1]
        m = self.segments
        segments = [
            sum(bits[i * len(bits) // m : (i + 1) * len(bits) // m]) for i in range(m)
        ]
        prefixes = [
            list(accumulate(segments[start:] + segments[:start])) for start in range(m)
        ]
        return np.array(prefixes, np.uint64).view(np.int64)


def find_near_duplicate_groups(
    docs_df: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the `key`, signed `fingerprint` and `component_id` of each row.

    `component_id` is the smallest id in the row's connected component, where edges link
    fingerprints within Hamming distance `max_distance`. Text shorter than a shingle is treated as
    one shingle. Null text and text without words have fingerprint zero and are matched as usual.
    Duplicate rows are preserved. Rows with null ids are clustered but never supply the component
    id, so it is null if all ids in the group are null. Other columns are ignored.
    """
    fingerprint = simhash.of_column(F.col(text)).alias("fingerprint")
    fingerprints_df = materialize(
        docs_df.select(F.col(key).alias("member"), fingerprint), "simhashes"
    )
    clusters_df = materialize(
        _cluster_fingerprints(fingerprints_df, simhash), "classes"
    )
    component_ids_df = clusters_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    labelled_df = salted_join(clusters_df, component_ids_df, ["root"], ["fingerprint"])
    members_df = salted_join(fingerprints_df, labelled_df, ["fingerprint"], ["member"])
    return members_df.select(F.col("member").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by text hash,
    then arbitrarily.
    """
    doc_key = document_key(F.col(key), F.col(text))
    temp_col = temp_column_name()
    fingerprint = simhash.of_column(F.col(text)).alias("fingerprint")
    fingerprints_df = materialize(
        docs_df.select(doc_key.alias("member"), fingerprint), "simhashes"
    )
    canonical_df = (
        _cluster_fingerprints(fingerprints_df, simhash)
        .groupBy("root")
        .agg(F.min("first").alias(temp_col))
        .select(temp_col)
    )
    return (
        docs_df.withColumn(temp_col, doc_key)
        .dropDuplicates([temp_col])
        .join(canonical_df, temp_col)
        .drop(temp_col)
    )


def link_fingerprints(
    fingerprints_df: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return `(node, parent)` edges with the same connectivity as all near-duplicate pairs.

    The `fingerprint` values must be distinct. Each task reduces its matching pairs to a forest.
    """
    pending_df = fingerprints_df.select(
        "fingerprint", F.lit(_ALL_BITS).cast("long").alias("ring")
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    needs_split = (F.count("*") > simhash.bucket_limit) & (
        F.bit_count(varying_bits) >= simhash.segments
    )
    level_dfs = []
    while not level_dfs or not pending_df.isEmpty():
        entries_df = pending_df.mapInArrow(
            partial(_assign_buckets, simhash),
            "fingerprint long, ring long, start long, head long",
        )
        buckets_df = entries_df.groupBy(*_BUCKET_KEYS).agg(
            varying_bits.alias("varying"), needs_split.alias("crowded")
        )
        candidates_df = salted_join(
            entries_df, buckets_df.filter("varying != 0"), _BUCKET_KEYS, ["fingerprint"]
        )
        candidates_df = materialize(candidates_df, "buckets")
        level_dfs.append(candidates_df.filter(~F.col("crowded")))
        pending_df = (
            candidates_df.filter("crowded")
            .selectExpr("fingerprint", "varying AS ring")
            .distinct()
        )
    grouped_by_bucket = reduce(DataFrame.unionByName, level_dfs).groupBy(*_BUCKET_KEYS)
    members_df = grouped_by_bucket.agg(F.collect_set("fingerprint").alias("members"))
    edges_df = members_df.mapInArrow(
        partial(_link_bucket_members, simhash), "node long, parent long"
    )
    return materialize(edges_df, "links")


def _cluster_fingerprints(fingerprints_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each distinct fingerprint with its smallest member (`first`) and component `root`."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("member").alias("first")
    )
    components_df = connected_components(link_fingerprints(distinct_df, simhash))
    joined_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.select(
        "fingerprint", "first", F.coalesce("parent", "fingerprint").alias("root")
    )


def _chains_by_row(simhash: SimHash, batch: pa.RecordBatch) -> np.ndarray:
    rings, inverse = np.unique(batch["ring"].to_numpy(), return_inverse=True)
    return np.stack([simhash.chains(ring) for ring in rings.tolist()])[inverse]


def _assign_buckets(
    simhash: SimHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket each fingerprint once per chain, by the chain head plus all bits outside the ring."""
    head_index = simhash.budgets().count(0) - 1
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        rings = batch["ring"].to_numpy()
        for start, head_masks in enumerate(
            _chains_by_row(simhash, batch)[:, :, head_index].T
        ):
            bucket_keys = [
                rings,
                np.full(len(batch), start),
                fingerprints & (head_masks | ~rings),
            ]
            yield pa.record_batch(
                [fingerprints, *bucket_keys], ["fingerprint", *_BUCKET_KEYS]
            )


def _link_bucket_members(
    simhash: SimHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link near-duplicates within each bucket by comparing members at increasing offsets."""
    thresholds = [
        (n, threshold)
        for n, threshold in enumerate(simhash.budgets()[:-1])
        if threshold
    ]
    for chunk in (chunk for batch in batches for chunk in iter_arrow_slices(batch)):
        members = chunk["members"].flatten().to_numpy()
        sizes = chunk["members"].value_lengths().to_numpy()
        bucket_ids = np.repeat(np.arange(len(chunk)), sizes)
        bucket_ends = np.repeat(sizes.cumsum(), sizes)
        chains = _chains_by_row(simhash, chunk)[
            np.arange(len(chunk)), chunk["start"].to_numpy()
        ]
        active = np.arange(len(members))
        edges = np.empty((2, 0), np.int64)
        for offset in range(1, sizes.max()):
            candidates = active = active[active + offset < bucket_ends[active]]
            diff_bits = members[candidates] ^ members[candidates + offset]
            for prefix, threshold in thresholds:
                distances = np.bitwise_count(
                    _as_uint64(diff_bits & chains[bucket_ids[candidates], prefix])
                )
                candidates = candidates[distances <= threshold]
                diff_bits = diff_bits[distances <= threshold]
            matches = candidates[
                np.bitwise_count(_as_uint64(diff_bits)) <= simhash.max_distance
            ]
            edges = np.hstack([edges, [members[matches], members[matches + offset]]])
            if edges.shape[1] > 2 * len(members):
                edges = np.array(find_local_components(*edges))
        yield pa.record_batch(list(find_local_components(*edges)), ["node", "parent"])


def _as_uint64(bits: np.ndarray) -> np.ndarray:
    return bits.view(np.uint64)
