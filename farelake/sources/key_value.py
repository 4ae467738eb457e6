"""Read and write serving-layer totals in a key-value store such as Redis."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession


class KeyValueClient(Protocol):
    """The subset of the Redis client interface used by this module."""

    def mset(self, mapping: Mapping[str, str]) -> object: ...

    def mget(self, keys: Sequence[bytes]) -> list[bytes | None]: ...

    def scan_iter(self, match: str, count: int) -> Iterator[bytes]: ...

    def close(self) -> None: ...


@dataclass(frozen=True)
class KeyValueSink:
    """Writes keys from executors in batched requests. `connect` is called once per task.

    Values are absolute rather than increments, so task and batch retries are idempotent.
    """

    connect: Callable[[], KeyValueClient]
    keys_per_request: int = 1000

    def read(self, spark: SparkSession, prefix: str) -> DataFrame:
        """Read the `key` and `value` of every entry under a prefix, as strings.

        The scan uses a single cursor, so one task streams the entries, one request at a time.
        """
        pattern = re.sub(r"[\\*?\[\]]", r"\\\g<0>", prefix) + "*"

        def scan_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(self.connect()) as client:
                matching_keys = iter(
                    client.scan_iter(match=pattern, count=self.keys_per_request)
                )
                while keys := list(islice(matching_keys, self.keys_per_request)):
                    columns = [
                        pa.array(values, pa.binary())
                        for values in (keys, client.mget(keys))
                    ]
                    yield pa.record_batch(columns, ["key", "value"])

        entries = spark.range(1, numPartitions=1).mapInArrow(
            scan_entries, "key binary, value binary"
        )
        # A scan may return duplicate keys.
        return entries.selectExpr("string(key)", "string(value)").dropDuplicates(
            ["key"]
        )

    def write(self, df: DataFrame, key_column: str, value_column: str) -> None:
        """Write each row as a key-value pair, converting the value to a string."""
        df.select(key_column, value_column).foreachPartition(self._write_partition)

    def _write_partition(self, rows: Iterator[Row]) -> None:
        with closing(self.connect()) as client:
            while chunk := list(islice(rows, self.keys_per_request)):
                client.mset({key: str(value) for key, value in chunk})


def redis_sink(url: str) -> KeyValueSink:
    """Create a sink for a `redis://host:port/db` URL. Executors also need the `redis` package."""
    try:
        import redis
    except ImportError as error:
        raise ImportError(
            "serving to Redis needs the redis package: farelake[redis]"
        ) from error
    return KeyValueSink(partial(redis.Redis.from_url, url))
