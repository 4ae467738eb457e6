"""Spark session creation and configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults applied unless the cluster or the caller has already set a value.
PREFERRED_SETTINGS = {
    # One vendor or zone can hold a third of all rows; handling that skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_override_lock = threading.RLock()


def get_or_create_session(
    app_name: str = "farelake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session or create one. `settings` override the cluster configuration."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    current_settings = spark.conf.getAll
    for key, value in PREFERRED_SETTINGS.items():
        if key not in current_settings:
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned for inputs of a few files."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return get_or_create_session(
        master=f"local[{cores}]", settings={**defaults, **(settings or {})}
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block, one thread at a time."""
    with _override_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
