"""Land source files unchanged under `raw/` in the bronze layer.

Executors copy the files and return a manifest entry for each: its name and object key and, if
verification is enabled, the size and SHA-256 computed by reading it back.
"""

from __future__ import annotations

import io
import logging
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType

from farelake.operators.sizing import broadcast_if_small
from farelake.schemas import struct
from farelake.sources.objects import S3_SETTINGS_PATTERN, ObjectStore, is_http_url
from farelake.sources.scratch import materialize, store_with_metrics
from farelake.sources.storage import Storage, join

logger = logging.getLogger(__name__)

RAW = "raw"
FAILED_DOWNLOADS = "errors/failed_downloads"
MANIFEST_SCHEMA = struct(
    file_name=StringType(),
    object_key=StringType(),
    size_bytes=LongType(),
    sha256=StringType(),
)

# An empty, "." or ".." path segment would resolve to a location that differs from the file name.
_UNSAFE_NAME_PATTERN = r"(\A|/)\.{0,2}(/|\z)"


def is_successful_download() -> Column:
    """Return whether a download got a response with a non-error HTTP status; never null."""
    return (F.col("http_status") < 400).eqNullSafe(True)


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the `file_name` and `body` of the latest successful download of each file.

    The latest fetch ids are selected from the metadata columns to avoid shuffling the bodies.
    """
    latest = (
        downloads.where(is_successful_download())
        .groupBy("file_name")
        .agg(F.max("fetch_id").alias("id"))
    )
    latest_ids = materialize(
        latest.select(F.col("id").alias("fetch_id")), "latest-downloads"
    )
    return downloads.join(
        broadcast_if_small(latest_ids), "fetch_id", "left_semi"
    ).select("file_name", "body")


def land_downloads(
    downloads: DataFrame, bronze_root: str, verify: bool = True
) -> DataFrame:
    """Land the latest successful download of each file, and record the failed downloads.

    A failure leaves any existing copy unchanged. Returns a manifest entry for each file name, with
    nulls if nothing could be stored, and its number of `failed_fetches`.
    """
    has_unsafe_name = F.col("file_name").rlike(_UNSAFE_NAME_PATTERN)
    error = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(~is_successful_download(), "http_error")
        .when(has_unsafe_name, "unsafe_name")
    )
    failed = downloads.drop("body").withColumn("error", error).dropna(subset="error")
    errors_path = join(bronze_root, FAILED_DOWNLOADS)
    failed, metrics = store_with_metrics(failed, errors_path)
    if metrics["rows"]:
        logger.error(
            "%d downloads failed; each is listed in %s", metrics["rows"], errors_path
        )

    manifest = _land(
        get_latest_downloads(downloads.where(~has_unsafe_name)), bronze_root, verify
    )
    failure_counts = failed.groupBy("file_name").agg(
        F.count("*").alias("failed_fetches")
    )
    return manifest.join(failure_counts, "file_name", "full").fillna(
        {"failed_fetches": 0}
    )


def get_landed_files(manifest: DataFrame, bronze_root: str) -> DataFrame:
    """Return `file_name` and `location` of every landed file in a manifest, regardless of name."""
    spark = manifest.sparkSession
    location = F.concat(
        F.lit(join(Storage(spark).qualified(bronze_root), "")), "object_key"
    )
    files = manifest.dropna(subset="object_key").select(
        "file_name", location.alias("location")
    )
    return files.repartition(spark.sparkContext.defaultParallelism, "file_name")


def land_sources(
    spark: SparkSession, sources: Mapping[str, str], bronze_root: str
) -> dict[str, list[str]]:
    """Fetch each source (an HTTP URL, a file or a folder) and land it under its name.

    Any source that cannot be fetched fails the job. Returns the files landed for each name.
    """
    storage = Storage(spark)
    files = {
        name: _list_source_files(storage, name, location)
        for name, location in sources.items()
    }
    urls = {name: url for source in files.values() for name, url in source.items()}
    source_table = pa.table({"file_name": list(urls), "url": list(urls.values())})
    _land(spark.createDataFrame(source_table), bronze_root, verify=False)
    logger.info("landed %d files in %s", len(urls), join(bronze_root, RAW))
    return {
        name: [join(bronze_root, RAW, file) for file in files[name]] for name in sources
    }


def _list_source_files(storage: Storage, name: str, location: str) -> dict[str, str]:
    """Map the target name of each file in a source to the location to fetch it from."""
    if is_http_url(location):
        return {name: location}
    location = storage.qualified(location)
    if storage.is_file(location):
        return {name: location}
    parts = storage.data_files(location) if storage.exists(location) else []
    if not parts:
        raise FileNotFoundError(f"nothing to land at {location}")
    return {join(name, part): join(location, part) for part in parts}


def _land(files: DataFrame, bronze_root: str, verify: bool) -> DataFrame:
    """Write each `file_name` from its `url`, falling back to `body`, and return the manifest."""
    storage = Storage(files.sparkSession)
    storage.make_folder(join(bronze_root, RAW))
    root = storage.qualified(bronze_root)
    arrow_schema = to_arrow_schema(MANIFEST_SCHEMA)
    settings = storage.settings(S3_SETTINGS_PATTERN)

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        object_store = ObjectStore(settings)
        for batch in batches:
            entries = [
                _land_file(object_store, root, verify, **file)
                for file in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    return materialize(files.mapInArrow(copy_files, MANIFEST_SCHEMA), "receipts")


def _land_file(
    object_store: ObjectStore,
    root: str,
    verify: bool,
    file_name: str,
    url: str | None = None,
    body: bytes | None = None,
) -> dict:
    key = join(RAW, file_name)
    with object_store.open(url) if url else io.BytesIO(body or b"") as content:
        object_store.put(join(root, key), content)
    size, sha256 = object_store.describe(join(root, key)) if verify else (None, None)
    return {
        "file_name": file_name,
        "object_key": key,
        "size_bytes": size,
        "sha256": sha256,
    }
