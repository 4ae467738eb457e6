"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing here lives on an executor, so losing one never loses an intermediate result.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.session import is_local
from farelake.sources.storage import ManagedFolder, Storage, join, literal

# Readers wait for the `_SUCCESS` marker, so it is written even if the cluster disables it.
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_scope: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the path of a new scratch folder that is unique across jobs and runs."""
    folder = ManagedFolder(Storage(spark), join(scratch_root(spark), "farelake"), label)
    _scope.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside a `with` block when it exits.

    DataFrames are lazy and may read those folders, so consume or write them before the block exits.
    """
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table using the schema of `rows`, which works even if it has no files."""
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(path))


def store(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a Parquet table in overwrite mode with the given writer `options`, and read it back."""
    rows.write.mode("overwrite").options(**options or {}).option(
        _SUCCESS_MARKER_KEY, True
    ).parquet(path)
    return read_with_schema_of(rows, path)


def store_with_metrics(
    rows: DataFrame,
    path: str,
    options: Mapping[str, str] | None = None,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Like `store`, but also return the row count (`rows`) and `metrics` observed on write."""
    observation = Observation()
    metric_columns = [
        column.alias(name) for name, column in {"rows": F.count("*"), **metrics}.items()
    ]
    return (
        store(rows.observe(observation, *metric_columns), path, options),
        observation.get,
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once, truncating its lineage and giving joins a reliable size estimate."""
    return store(rows, scratch_folder(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return the metrics collected by `store_with_metrics`."""
    return store_with_metrics(rows, scratch_folder(rows.sparkSession, label), **metrics)
