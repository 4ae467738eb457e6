"""Validate and load many small Parquet trip files with schema drift.

Spark's reader applies one schema to all files, matches column names case-insensitively, and either
fails on a corrupt file or silently keeps part of it. Instead, each file is represented as a row,
with its bytes in `body` or its URL in `location`. Tasks decode the files with Arrow, one record
batch at a time, and load or skip each file in full. Out-of-memory and fetch errors fail the task
rather than skipping the file.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from farelake.operators.silver import replace_nan_with_null
from farelake.schemas import REQUIRED_TRIP_COLUMNS, TRIPS_SCHEMA, struct, select_fields
from farelake.sources.objects import S3_SETTINGS_PATTERN, ObjectStore
from farelake.sources.scratch import read_with_schema_of
from farelake.sources.storage import Storage

logger = logging.getLogger(__name__)

OK = "ok"
VERDICT_SCHEMA = struct(
    verdict=StringType(), problem_columns=StringType(), row_count=LongType()
)
LOADED_COLUMNS = select_fields(
    TRIPS_SCHEMA, ("trip_id", *REQUIRED_TRIP_COLUMNS.names, "total_amount")
)

_REQUIRED_ARROW_SCHEMA = to_arrow_schema(REQUIRED_TRIP_COLUMNS)
_LOADED_ARROW_SCHEMA = to_arrow_schema(LOADED_COLUMNS)
_DECODED_SCHEMA = StructType(
    [
        *struct(file_name=StringType(), outcome=StringType(), reason=StringType()),
        *LOADED_COLUMNS,
    ]
)


class LoadedFiles(NamedTuple):
    """The loaded trip rows, and the `file_name` and `reason` of each skipped file."""

    trips: DataFrame
    skipped: DataFrame


class _ValidationResult(NamedTuple):
    verdict: str
    problem_columns: str | None = None
    row_count: int | None = None


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate each file, replacing `body` with `verdict`, `problem_columns` and `row_count`.

    The verdict is `unreadable`, `missing_columns`, `wrong_types` or `ok`, whichever applies
    first. Column names must match exactly; column order and extra columns are ignored.
    """
    passthrough_schema = files_df.drop("body").schema
    verdict_schema = to_arrow_schema(VERDICT_SCHEMA)

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.RecordBatch.from_pylist(
                [_validate_file(body.as_buffer())._asdict() for body in batch["body"]],
                verdict_schema,
            )
            columns = [
                *batch.select(passthrough_schema.names).columns,
                *results.columns,
            ]
            yield pa.RecordBatch.from_arrays(
                columns, [*passthrough_schema.names, *VERDICT_SCHEMA.names]
            )

    return files_df.mapInArrow(
        validate_batches, StructType([*passthrough_schema, *VERDICT_SCHEMA])
    )


def load_files(files_df: DataFrame, root: str) -> LoadedFiles:
    """Load all valid files into one table, tagging each row with its `file_name`.

    Each file is fetched once: a single write under `root` puts valid rows in the `outcome=loaded`
    partition and one row per invalid file, with the reason, in `outcome=skipped`.
    """
    source_column = "body" if "body" in files_df.columns else "location"
    s3_settings = Storage(files_df.sparkSession).settings(S3_SETTINGS_PATTERN)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        object_store = ObjectStore(s3_settings)
        for batch in batches:
            for file_name, source in zip(
                batch["file_name"].to_pylist(), batch[source_column], strict=True
            ):
                body = (
                    source.as_buffer()
                    if source_column == "body"
                    else object_store.read(source.as_py())
                )
                yield from _decode_file(file_name, body)

    is_skipped = F.col("outcome") == "skipped"
    observation = Observation()
    decoded_df = replace_nan_with_null(
        files_df.select("file_name", source_column).mapInArrow(
            decode_batches, _DECODED_SCHEMA
        )
    )
    observed_df = decoded_df.observe(
        observation, F.count_if(is_skipped).alias("skipped")
    )
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("outcome").parquet(root)
    if observation.get["skipped"]:
        logger.warning(
            "skipped %d files; see %s/outcome=skipped", observation.get["skipped"], root
        )
    stored_df = read_with_schema_of(decoded_df, root)
    return LoadedFiles(
        trips=stored_df.where(~is_skipped).select("file_name", *LOADED_COLUMNS.names),
        skipped=stored_df.where(is_skipped).select("file_name", "reason"),
    )


def _open(body: pa.Buffer | bytes | None) -> pq.ParquetFile:
    return pq.ParquetFile(pa.BufferReader(body or b""))


def _validate_file(body: pa.Buffer | bytes | None) -> _ValidationResult:
    """Validate a file by decoding all of it, since a valid footer does not rule out corrupt pages."""
    try:
        parquet_file = _open(body)
        schema = parquet_file.schema_arrow
        row_count = sum(map(len, parquet_file.iter_batches(use_threads=False)))
    except MemoryError:
        raise
    except (pa.ArrowException, OSError, UnicodeDecodeError):
        return _ValidationResult("unreadable")
    if row_count != parquet_file.metadata.num_rows:
        return _ValidationResult("unreadable")
    missing_columns = set(_REQUIRED_ARROW_SCHEMA.names) - set(schema.names)
    if missing_columns:
        return _ValidationResult(
            "missing_columns", ",".join(sorted(missing_columns)), row_count
        )
    type_mismatches = [
        field.name
        for field in _REQUIRED_ARROW_SCHEMA
        if _find_compatible_column_index(schema, field) is None
    ]
    if type_mismatches:
        return _ValidationResult(
            "wrong_types", ",".join(sorted(type_mismatches)), row_count
        )
    return _ValidationResult(OK, None, row_count)


def _find_compatible_column_index(
    schema: pa.Schema, target_field: pa.Field
) -> int | None:
    """Return the index of `target_field`, or None if it is missing or its type cannot be upcast."""
    indices = schema.get_all_field_indices(target_field.name)
    if not indices:
        return None
    source_type = schema.field(indices[0]).type
    if pa.types.is_timestamp(target_field.type):
        is_compatible = pa.types.is_timestamp(source_type)
    else:
        both_floating = pa.types.is_floating(
            target_field.type
        ) and pa.types.is_floating(source_type)
        is_compatible = both_floating or pa.types.is_integer(source_type)
    return indices[0] if is_compatible else None


def _decode_file(
    file_name: str, body: pa.Buffer | bytes | None
) -> Iterator[pa.RecordBatch]:
    """Yield a valid file's rows cast to the target schema, or one row with the skip reason."""

    def build_batch(columns: list[pa.Array], *metadata: str | None) -> pa.RecordBatch:
        metadata_columns = [
            pa.repeat(pa.scalar(value, pa.string()), len(columns[0]))
            for value in metadata
        ]
        return pa.record_batch([*metadata_columns, *columns], _DECODED_SCHEMA.names)

    result = _validate_file(body)
    if result.verdict == OK:
        for batch in _open(body).iter_batches(use_threads=False):
            columns = [_upcast_column(batch, field) for field in _LOADED_ARROW_SCHEMA]
            yield build_batch(columns, file_name, "loaded", None)
    else:
        reason = ": ".join(filter(None, (result.verdict, result.problem_columns)))
        columns = [pa.nulls(1, field.type) for field in _LOADED_ARROW_SCHEMA]
        yield build_batch(columns, file_name, "skipped", reason)


def _upcast_column(batch: pa.RecordBatch, target_field: pa.Field) -> pa.Array:
    index = _find_compatible_column_index(batch.schema, target_field)
    if index is None:
        return pa.nulls(len(batch), target_field.type)
    column = batch.column(index)
    if pa.types.is_timestamp(column.type) and column.type.tz:
        column = pc.local_timestamp(column)
    return (
        column
        if column.type == target_field.type
        else column.cast(target_field.type, safe=False)
    )
