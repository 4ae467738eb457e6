"""Distributed lookup of the corpus-wide count of every n-gram, without loading a full count table.

Shuffling one row per token would take several times the size of the text. Instead, texts are
stored once as blocks of a few million tokens. Each block sends its distinct n-grams and their local
counts to shards partitioned by hash range. A shard sums the counts and responds to each block in
request order, so responses need no n-gram keys. A shard receives an n-gram at most once per block,
however frequent it is. Shards grow in number rather than size, so requests shrink as the corpus
grows, down to one n-gram each; all rows of a block or shard are therefore packed in one pass.

N-grams are identified by 64-bit hashes. Expect about three collisions per ten billion words.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from farelake.llm import packing
from farelake.llm.text import split_lowercase_words, iter_arrow_slices
from farelake.session import get_shuffle_partitions

# Text roles: counted; counted, but held out while fitting weights; or lookup only.
KEPT, DELETED, UNCOUNTED = 0, 1, 2

_BLOCK_SCHEMA = "role int, n_tokens long, vocabulary binary, tokens binary"
_REQUEST_SCHEMA = (
    "block long, role int, n int, shard long, hashes binary, counts binary"
)
_RESPONSE_SCHEMA = (
    "block long, role int, n int, shard long, counts binary, kept binary, n_types long"
)


class TokenBlock:
    """A block of tokenized texts with the same role. Token 0 marks the end of each text."""

    def __init__(self, row: pa.Table) -> None:
        self.number = row["block"][0].as_py()
        self.role = row["role"][0].as_py()
        self._word_hashes = packing.unpack(row["vocabulary"][0].as_py()).cumsum()
        self._tokens = packing.unpack(row["tokens"][0].as_py()).astype(np.int32)
        self.starts = np.append(0, np.flatnonzero(self._tokens == 0)[:-1] + 1)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted distinct n-gram hashes and their inverse index for n = 1 to `order`.

        The inverse index maps each token to the n-gram ending at that token.
        """
        hashes, inverse = self._word_hashes, self._tokens
        yield hashes, inverse
        for _ in range(1, order):
            ngram_hashes = (
                _splitmix64(self.before(hashes[inverse], 0))
                + self._word_hashes[self._tokens]
            )
            hashes, inverse = np.unique(ngram_hashes, return_inverse=True)
            yield hashes, inverse

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def counts(self, responses: pa.Table, column: str, order: int) -> list[np.ndarray]:
        """Return the count of the n-gram ending at each token for n = 1 to `order`."""
        responses = responses.sort_by("shard")
        counts_by_order = []
        for n, (_, inverse) in enumerate(self.ngrams(order), 1):
            packed_counts = responses[column].filter(responses["n"].to_numpy() == n)
            counts_by_order.append(
                packing.unpack_rows(packed_counts)[0].view(np.int64)[inverse]
            )
        return counts_by_order


def build_token_blocks(texts_df: DataFrame, block_tokens: int) -> DataFrame:
    """Build token blocks from `id`, `role` and binary `text`. The caller must materialize them."""
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "ids", ArrayType(texts_df.schema["id"].dataType)
    )
    blocks_df = texts_df.mapInArrow(
        partial(_build_block_batches, to_arrow_schema(schema), block_tokens), schema
    )
    return blocks_df.withColumn("block", F.monotonically_increasing_id())


def lookup_ngram_counts(blocks_df: DataFrame, order: int, shards: int) -> DataFrame:
    """Return each shard's responses to each block's count requests.

    `counts` holds the total counts. For `DELETED` blocks, `kept` holds the counts from `KEPT`
    blocks only. `n_types` sums to the number of distinct counted n-grams for each length `n`.
    """
    requests = blocks_df.drop("ids").mapInArrow(
        partial(_build_count_requests, order, shards), _REQUEST_SCHEMA
    )
    # Packed rows are small but expensive to process, so their partitions must not be coalesced.
    repartitioned_df = requests.repartition(
        get_shuffle_partitions(blocks_df.sparkSession), "n", "shard"
    )
    return repartitioned_df.groupBy("n", "shard").applyInArrow(
        _resolve_count_requests, _RESPONSE_SCHEMA
    )


def map_blocks_with_counts(
    blocks_df: DataFrame,
    responses_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup each block's row with its count responses and apply `func`."""
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(func, schema)
    )


class _BlockBuilder:
    """Accumulates tokenized texts into a single block."""

    def __init__(self) -> None:
        self.ids, self.tokens = [], array("i")
        self.numbers = defaultdict(count(1).__next__)

    def add(self, doc_id: object, text: bytes | None) -> None:
        self.ids.append(doc_id)
        self.tokens.extend(map(self.numbers.__getitem__, split_lowercase_words(text)))
        self.tokens.append(0)

    def to_row(self, role: int, schema: pa.Schema) -> pa.RecordBatch:
        # Hash 0 is reserved for the end-of-text token.
        hashes = [0, *(xxhash.xxh64_intdigest(word) or 1 for word in self.numbers)]
        vocabulary, inverse = np.unique(
            np.array(hashes, np.uint64), return_inverse=True
        )
        tokens = inverse[np.frombuffer(self.tokens, np.int32)]
        deltas = np.diff(vocabulary, prepend=np.uint64(0))
        row = role, len(tokens), packing.pack(deltas), packing.pack(tokens), self.ids
        return pa.record_batch([[value] for value in row], schema=schema)


def _build_block_batches(
    schema: pa.Schema, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    builders: dict[int, _BlockBuilder] = defaultdict(_BlockBuilder)
    for row in (
        row
        for batch in batches
        for chunk in iter_arrow_slices(batch)
        for row in chunk.to_pylist()
    ):
        role = row["role"]
        builders[role].add(row["id"], row["text"])
        if len(builders[role].tokens) >= block_tokens:
            yield builders.pop(role).to_row(role, schema)
    for role, builder in builders.items():
        yield builder.to_row(role, schema)


def _build_count_requests(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        TokenBlock(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
    ):
        for n, (hashes, inverse) in enumerate(block.ngrams(order), 1):
            counts = np.bincount(inverse) * (block.role != UNCOUNTED)
            shard_ids, lengths = np.unique(
                (hashes >> 32) * shards >> 32, return_counts=True
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(block.number, len(shard_ids)),
                    "role": np.full(len(shard_ids), block.role, np.int32),
                    "n": np.full(len(shard_ids), n, np.int32),
                    "shard": shard_ids.view(np.int64),
                    "hashes": packing.pack_sorted_rows(hashes, lengths),
                    "counts": packing.pack_rows(counts, lengths),
                }
            )


def _resolve_count_requests(requests: pa.Table) -> pa.Table:
    hashes, lengths = packing.unpack_sorted_rows(requests["hashes"])
    counts = packing.unpack_rows(requests["counts"])[0]
    roles = requests["role"].to_numpy()
    inverse = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(inverse, counts)
    kept_totals = np.bincount(inverse, counts * np.repeat(roles == KEPT, lengths))
    kept_totals_for_deleted = kept_totals[inverse[np.repeat(roles == DELETED, lengths)]]
    return pa.table(
        {name: requests[name] for name in ("block", "role", "n", "shard")}
        | {
            "counts": packing.pack_rows(totals[inverse], lengths),
            "kept": packing.pack_rows(
                kept_totals_for_deleted, lengths * (roles == DELETED)
            ),
            "n_types": np.count_nonzero(totals) * (np.arange(len(requests)) == 0),
        }
    )


def _splitmix64(hashes: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step so that n-gram hashes depend on word order."""
    hashes = hashes + 0x9E3779B97F4A7C15
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes
