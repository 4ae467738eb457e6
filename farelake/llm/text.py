"""Shared helpers for text operators: word tokenization, document keys and Arrow UDFs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 1024 * 1024


def words(text: Column) -> Column:
    """Split a text column into words. Null text produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def split_lowercase_words(text: bytes | None) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing only A-Z. Null text produces an empty list."""
    return text.lower().split() if text else []


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a key that distinguishes documents with duplicate or null ids.

    Keys sort by id, with null ids last.
    """
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def resolve_vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small local relation via Arrow, since passing a list would start Python workers."""
    row_type = to_arrow_type(DataType.fromDDL(schema))
    batch = pa.RecordBatch.from_struct_array(pa.array(list(rows), row_type))
    if not len(batch):
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(pa.table(batch), schema)


def iter_arrow_slices(
    values: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield Arrow slices of up to 1 MiB, or a single row if that row is larger.

    Python objects use many times the memory of their Arrow representation, so a whole batch of
    long texts must not be converted at once.
    """
    if len(values) <= 1 or values.nbytes <= _SLICE_BYTES:
        yield values
    else:
        midpoint = len(values) // 2
        yield from iter_arrow_slices(values.slice(0, midpoint))
        yield from iter_arrow_slices(values.slice(midpoint))


def map_values(
    values: Column, return_type: str, mapper_factory: Callable[[], Callable[[Any], Any]]
) -> Column:
    """Map each value with an Arrow UDF. Each task creates its own mapper with `mapper_factory`."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            for chunk in iter_arrow_slices(batch):
                yield pa.array(
                    [mapper(value) for value in chunk.to_pylist()], arrow_type
                )

    return F.arrow_udf(map_batches, spark_type)(values)


def map_texts(
    text: Column,
    return_type: str,
    mapper_factory: Callable[[], Callable[[str | None], Any]],
) -> Column:
    """Apply `map_values` to a text column, first replacing invalid UTF-8 bytes with U+FFFD."""
    return map_values(F.make_valid_utf8(text), return_type, mapper_factory)
