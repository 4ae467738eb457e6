"""Structured Streaming file source for Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.sources.storage import Storage, literal

_FILES_PER_CORE = 4

# By default Spark ignores files whose modification time is over a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    *,
    in_order: bool = False,
    nested: bool = False,
) -> DataFrame:
    """Stream Parquet files from a folder as they arrive, oldest first. Also accepts a single file.

    A micro-batch reads at most `files_per_batch` files, by default a few per core. Modification
    times can tie, so `in_order` puts all available files in each micro-batch, and the consumer must
    sort the rows itself. `nested` reads subfolders recursively, regardless of their names. Files
    are tracked by path, so the folder should be append-only.
    """
    pattern = literal(path)
    if Storage(spark).is_file(path):
        # The file source requires a folder or a glob; braces turn a single file name into a glob.
        folder, slash, name = pattern.rpartition("/")
        pattern = f"{folder}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if not in_order:
        limit = (
            files_per_batch or _FILES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        reader = reader.option("maxFilesPerTrigger", limit)
    return reader.parquet(pattern, recursiveFileLookup=nested)
