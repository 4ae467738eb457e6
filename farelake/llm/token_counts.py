"""Token counts, with totals by source, language and tokenizer maintained incrementally."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.text import map_texts, create_local_dataframe
from farelake.sources.scratch import materialize
from farelake.sources.storage import ManagedFolder, Storage, join, literal

# Pre-tokenization regex used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

GROUP_KEYS = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class RankFile:
    """A byte-level BPE vocabulary, versioned by a hash of its contents and split pattern."""

    version: str
    ranks: dict[bytes, int]
    pattern: str

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> RankFile:
        """Load a `.tiktoken` file with one Base64-encoded token and its rank per line."""
        content = Path(path).read_bytes()
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        digest = hashlib.sha256(content + pattern.encode()).hexdigest()
        return cls(f"{Path(path).stem}@{digest[:12]}", ranks, pattern)

    def counter(self) -> Callable[[str | None], int]:
        """Return a token-counting function that treats special tokens as plain text."""
        encoding_kwargs = {"mergeable_ranks": self.ranks, "special_tokens": {}}
        encoding = tiktoken.Encoding(
            self.version, pat_str=self.pattern, **encoding_kwargs
        )

        def count_tokens(text: str | None) -> int:
            try:
                return len(encoding.encode_to_numpy(text or "", disallowed_special=()))
            except ValueError:
                # tiktoken's regex engine overflows its stack on a run of a million characters.
                fallback_encoding = tiktoken.Encoding(
                    self.version, pat_str="(?s).+", **encoding_kwargs
                )
                parts = regex.findall(self.pattern, text)
                return sum(
                    len(fallback_encoding.encode_ordinary(part)) for part in parts
                )

        return count_tokens


def with_token_counts(
    docs: DataFrame, vocabulary: RankFile, *, text: str = "text"
) -> DataFrame:
    """Add or replace `tokenizer` and `n_tokens`, counted over the full text (0 if null)."""
    n_tokens = map_texts(F.col(text), "long", vocabulary.counter)
    return docs.withColumns(
        {"tokenizer": F.lit(vocabulary.version), "n_tokens": n_tokens}
    )


class TokenLedger:
    """Maintains corpus token totals incrementally, without re-tokenizing unchanged documents.

    Each batch is converted to deltas (new counts minus previous counts), which are added to the
    running totals. Deltas and totals are written to a new folder and published atomically by
    creating a commit file. A batch interrupted before its commit has no effect, and replays are
    deduplicated by batch id. Concurrent writers are not supported.

    A batch reads deltas from at most `max_layers` folders. Beyond that, they are first compacted
    into a snapshot, so the cost of a batch does not grow with the commit history.
    """

    def __init__(self, spark: SparkSession, path: str, max_layers: int = 32) -> None:
        if max_layers < 1:
            raise ValueError("a ledger needs at least one layer")
        self._spark = spark
        self._path = path
        self._storage = Storage(spark)
        self._max_layers = max_layers

    def totals(self) -> DataFrame:
        """Return `n_documents` and `n_tokens` per non-empty `GROUP_KEYS` group, null keys included."""
        return self._read(self._commits()[-1:], "totals", _TOTALS_SCHEMA)

    def apply(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit a batch and return True, or return False if `batch_id` is already committed.

        `upserts` must have `doc_id`, the `GROUP_KEYS` and `n_tokens` (null counts as 0). Its rows
        are upserted on (`doc_id`, `tokenizer`). The `doc_id` values in `deletes` are removed first,
        across all tokenizers; unknown ids are ignored.

        Duplicate ids within a batch are all counted, and are later replaced together. Rows with a
        null id are counted but cannot be updated or deleted. Other columns are ignored.
        """
        commits = self._commits()
        tag = hashlib.sha256(batch_id.encode()).hexdigest()
        if any(commit.endswith(tag) for commit in commits):
            return False
        if len(_get_active_commits(commits)) > self._max_layers:
            commits.append(self._take_snapshot(commits))
        deltas = self._signed(
            self._read(_get_active_commits(commits), "entries", _ENTRIES_SCHEMA),
            upserts,
            deletes,
        )
        folder = ManagedFolder(self._storage, self._path, "batch")
        deltas.write.parquet(join(folder.path, "entries"))

        stored_deltas = self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            literal(join(folder.path, "entries"))
        )
        totals = _sum_deltas(
            self._read(commits[-1:], "totals", _TOTALS_SCHEMA).unionByName(
                stored_deltas
            ),
            *GROUP_KEYS,
        )
        self._commit(len(commits), tag, folder, totals)
        return True

    def _take_snapshot(self, commits: list[str]) -> str:
        """Commit a snapshot of per-document counts. Older folders are kept but no longer read."""
        folder = ManagedFolder(self._storage, self._path, _SNAPSHOT)
        history = self._read(_get_active_commits(commits), "entries", _ENTRIES_SCHEMA)
        _sum_deltas(history, "doc_id", *GROUP_KEYS).write.parquet(
            join(folder.path, "entries")
        )
        totals = self._read(commits[-1:], "totals", _TOTALS_SCHEMA)
        return self._commit(len(commits), _SNAPSHOT, folder, totals)

    def _commit(
        self, version: int, tag: str, folder: ManagedFolder, totals: DataFrame
    ) -> str:
        totals.write.parquet(join(folder.path, "totals"))
        commit_path = join(self._path, "commits", f"{version:012d}-{tag}")
        self._storage.create_text(commit_path, folder.name)
        return commit_path

    def _signed(
        self, history: DataFrame, upserts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        """Compute the signed deltas for a batch. Unchanged counts produce no rows."""
        new_counts = deleted_ids = history.limit(0)
        if upserts is not None:
            keys = [F.col(name).cast("string") for name in GROUP_KEYS]
            new_counts = upserts.select(
                F.col("doc_id").cast("long"),
                *keys,
                F.lit(1).cast("long").alias("n_documents"),
                F.zeroifnull("n_tokens").cast("long").alias("n_tokens"),
            )
            # Materialize because the result is read twice and tokenization is expensive.
            new_counts = materialize(
                _sum_deltas(new_counts, "doc_id", *GROUP_KEYS), "token-counts"
            )
        if deletes is not None:
            deleted_ids = deletes.select(F.col("doc_id").cast("long")).distinct()
        remaining = history.join(deleted_ids, "doc_id", "left_anti")
        superseded = remaining.join(new_counts, ["doc_id", "tokenizer"], "left_semi")
        retractions = superseded.unionByName(
            history.join(deleted_ids, "doc_id", "left_semi")
        )
        negated = {name: -F.col(name) for name in ("n_documents", "n_tokens")}
        return _sum_deltas(
            new_counts.unionByName(retractions.withColumns(negated)),
            "doc_id",
            *GROUP_KEYS,
        )

    def _commits(self) -> list[str]:
        return self._storage.matching(join(self._path, "commits"), "[0-9]*")

    def _read(self, commits: list[str], table: str, schema: str) -> DataFrame:
        if not commits:
            return create_local_dataframe(self._spark, [], schema)
        folders = [
            join(self._path, self._storage.read_text(commit), table)
            for commit in commits
        ]
        return self._spark.read.schema(schema).parquet(*map(literal, folders))


def _get_active_commits(commits: list[str]) -> list[str]:
    """Return the commits from the latest snapshot onwards, or all if there is no snapshot."""
    snapshot_indices = [
        i for i, commit in enumerate(commits) if commit.endswith(_SNAPSHOT)
    ]
    return commits[max(snapshot_indices, default=0) :]


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum signed deltas by `keys`, dropping groups that net to zero."""
    sums = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
    return deltas.groupBy(*keys).agg(*sums).filter("n_documents != 0 OR n_tokens != 0")
