"""Storage layout and build steps for the bronze, silver and gold layers."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType

from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules
from farelake.operators.silver import to_silver
from farelake.operators.sizing import repartition_if_small
from farelake.operators.summaries import SUMMARIES, get_summary
from farelake.sources.csv_files import read_csv, write_csv_file
from farelake.sources.landing import RAW, land_sources
from farelake.sources.scratch import scratch_folder, store_with_metrics
from farelake.sources.storage import Storage, join, literal
from farelake.sources.zone_files import read_zone_file

logger = logging.getLogger(__name__)

TRIPS_FILE = "trips.parquet"
ZONES_FILE = "zones.csv"


@dataclass(frozen=True)
class Lake:
    """Root paths of the three layers: local directories, HDFS paths or object store URLs."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Lake:
        """Return a lake with all three layers under `root`."""
        return cls(join(root, "bronze"), join(root, "silver"), join(root, "gold"))

    def raw(self, name: str) -> str:
        """Return the path of a raw source in bronze."""
        return join(self.bronze, RAW, name)

    def processed(self, name: str = TRIPS_FILE) -> str:
        """Return the path of a silver table, defaulting to the trips table."""
        return join(self.silver, "processed", name)

    def aggregate(self, name: str) -> str:
        """Return the path of a gold file or table."""
        return join(self.gold, "aggregates", f"gold_{name}")

    def model(self, name: str) -> str:
        """Return the path of a saved model."""
        return join(self.gold, "models", name)


def get_or_create_lake(spark: SparkSession, lake: Lake | None) -> Lake:
    """Return `lake` if provided, otherwise a new, empty lake in the scratch directory."""
    return lake or Lake.under(scratch_folder(spark, "lake"))


def build_silver(
    trips: DataFrame,
    lookup: DataFrame,
    lake: Lake,
    rules: CleaningRules = DEFAULT_RULES,
    deterministic: bool = False,
) -> int:
    """Overwrite the silver table and return its row count.

    A missing required column raises `SchemaError` before anything is written. With
    `deterministic`, the same input produces identical files, even if a shuffle reorders its rows.
    """
    repartitioned = repartition_if_small(trips)
    silver = to_silver(repartitioned, lookup, rules)
    if deterministic and repartitioned is not trips:
        sort_cols = [
            field.name
            for field in silver.schema
            if isinstance(field.dataType, AtomicType)
        ]
        silver = silver.sortWithinPartitions(*map("`{}`".format, sort_cols))
    _, metrics = store_with_metrics(silver, lake.processed())
    logger.info("silver has %d rows in %s", metrics["rows"], lake.processed())
    return metrics["rows"]


def silver_is_complete(spark: SparkSession, lake: Lake) -> bool:
    """Return whether the last write to the silver table left a `_SUCCESS` marker."""
    return Storage(spark).exists(join(lake.processed(), "_SUCCESS"))


def read_silver(
    spark: SparkSession, lake: Lake, wait_seconds: float = 0, poll_seconds: float = 30
) -> DataFrame:
    """Read the silver table once it is complete; raise `FileNotFoundError` on timeout."""
    deadline = time.monotonic() + wait_seconds
    while not silver_is_complete(spark, lake):
        remaining = deadline - time.monotonic()
        if remaining <= 0:
            raise FileNotFoundError(
                f"there is no complete silver table at {lake.processed()}"
            )
        logger.info(
            "waiting up to %.0f more seconds for %s", remaining, lake.processed()
        )
        time.sleep(min(poll_seconds, remaining))
    return spark.read.parquet(literal(lake.processed()))


def publish_summary(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """Write the named summary of the silver table as a sorted CSV file and read it back.

    Raises `ValueError` for an unknown name.
    """
    summary = get_summary(name)
    summary_df = summary.compute(read_silver(spark, lake))
    path = lake.aggregate(f"{name}.csv")
    write_csv_file(summary_df, path, summary.order())
    logger.info("published %s", path)
    return read_csv(spark, path, summary_df.schema)


def refresh(
    spark: SparkSession,
    lake: Lake,
    trips_source: str,
    zones_source: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Land both sources, rebuild silver, then publish and return every summary.

    Each layer starts only after its upstream layer succeeds and overwrites its own output,
    so an interrupted refresh is safe to rerun.
    """
    storage = Storage(spark)
    for root in (lake.bronze, lake.silver, lake.gold):
        storage.make_folder(root)
    landed = land_sources(
        spark, {TRIPS_FILE: trips_source, ZONES_FILE: zones_source}, lake.bronze
    )
    # Read only the files landed by this run: part files from an earlier delivery may remain.
    reader = spark.read
    if not storage.is_file(lake.raw(TRIPS_FILE)):
        reader = reader.option("basePath", lake.raw(TRIPS_FILE))
    trips = reader.parquet(*map(literal, landed[TRIPS_FILE]))
    build_silver(trips, read_zone_file(spark, *landed[ZONES_FILE]), lake, rules)
    return {name: publish_summary(spark, lake, name) for name in SUMMARIES}
