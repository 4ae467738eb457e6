"""Daily silver loads and compaction of the resulting small files."""

from __future__ import annotations

import logging
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions.clock import month_start
from farelake.operators.sizing import MEGABYTE
from farelake.plans.lake import Lake, get_or_create_lake
from farelake.schemas import FARE, PICKUP_AT
from farelake.sources.dataset import derive_silver
from farelake.sources.scratch import materialize
from farelake.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

DAILY_TABLE = "trips_by_pickup_month"


class DailySilver:
    """A silver table partitioned by pickup month, with atomic commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = VersionedTable(spark, path)

    def load(self, silver: DataFrame, replace: bool = False) -> None:
        """Append silver rows in separate files per delivery date, or overwrite if `replace`."""
        retained_parts = (
            self._table.version().parts if self._table.exists() and not replace else ()
        )
        partition_exprs = {
            "month": month_start(PICKUP_AT),
            "delivered": F.col("delivery_date"),
        }
        self._table.commit(silver, retained_parts, partition_exprs)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._table.read()

    def files(self) -> DataFrame:
        """Return each file's `pickup_month`, `path`, `bytes` and `first`/`last` pickup time."""
        month = month_start(PICKUP_AT).alias("pickup_month")
        file_cols = F.expr("_metadata.file_path AS path"), F.expr(
            "_metadata.file_size AS bytes"
        )
        pickup_bounds = F.min(PICKUP_AT).alias("first"), F.max(PICKUP_AT).alias("last")
        version = self._table.version()
        df = (
            self.read()
            if version.parts
            else self._spark.read.schema(version.schema).parquet()
        )
        return df.groupBy(month, *file_cols).agg(*pickup_bounds)

    def compact(self, target_bytes: int = 128 * MEGABYTE) -> int:
        """Compact and cluster files by pickup time; return the number of months rewritten.

        Each month is committed separately, so an interrupted run keeps its progress. Replaced
        files are deleted if this instance wrote them; otherwise they are left unreferenced.
        """
        version, parts_by_month = self._table.version(), defaultdict(list)
        for part in version.parts:
            parts_by_month[part.rpartition("=")[2]].append(part)
        months_to_compact = _find_months_to_compact(
            self.files(), target_bytes
        ).collect()
        for month, num_files in months_to_compact:
            df = self._table.read_parts(parts_by_month[month], version.schema)
            # Rows with the same timestamp may need several files, so break ties by source position.
            salted = df.withColumn(
                "_place", F.hash("_metadata.file_path", "_metadata.row_index")
            )
            repartitioned = salted.repartitionByRange(
                num_files, PICKUP_AT, "_place"
            ).drop("_place")
            version = self._table.commit(
                repartitioned.sortWithinPartitions(PICKUP_AT),
                keep=[
                    part for part in version.parts if part not in parts_by_month[month]
                ],
                folders={"month": F.lit(month)},
            )
            logger.info("compacted %s into at most %d files", month, num_files)
        self._table.expire_before(version)
        return len(months_to_compact)


@job
def compact_silver_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write silver as daily files, compact them, and report totals and file counts per month."""
    table = DailySilver(spark, get_or_create_lake(spark, lake).processed(DAILY_TABLE))

    def count_files(alias: str) -> DataFrame:
        return table.files().groupBy("pickup_month").agg(F.count("*").alias(alias))

    table.load(derive_silver(spark, data_dir), replace=True)
    before = materialize(count_files("files_before"), "file-counts")
    table.compact()
    by_month = table.read().groupBy(month_start(PICKUP_AT).alias("pickup_month"))
    totals = by_month.agg(
        F.count("*").alias("row_count"),
        F.sum(FARE).alias("total_fare"),
        F.count_distinct("delivery_date").alias("delivery_days"),
    )
    return totals.join(before, "pickup_month").join(
        count_files("files_after"), "pickup_month"
    )


def _find_months_to_compact(files: DataFrame, target_bytes: int) -> DataFrame:
    """Return months with too many, oversized or overlapping files, and their target file count."""
    window = Window.partitionBy("pickup_month").orderBy("first", "last")
    needs_rewrite = (F.col("first") < F.lag("last").over(window)) | (
        F.col("bytes") > 2 * target_bytes
    )
    target_files = F.ceil(F.sum("bytes") / target_bytes)
    by_month = files.withColumn("flawed", needs_rewrite).groupBy(
        F.col("pickup_month").cast("string")
    )
    needs_compaction = F.bool_or("flawed") | (F.count("*") > target_files)
    return (
        by_month.agg(target_files, needs_compaction.alias("untidy"))
        .filter("untidy")
        .drop("untidy")
    )
