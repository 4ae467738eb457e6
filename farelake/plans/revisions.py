"""Merge late, corrected and withdrawn trip records into silver and restate gold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules
from farelake.operators.salting import skew_join
from farelake.operators.silver import to_silver
from farelake.operators.summaries import filter_known_boroughs
from farelake.plans.lake import Lake, get_or_create_lake
from farelake.schemas import BOROUGH_PAIR, FARE, PICKUP_AT, VENDOR
from farelake.sources.dataset import derive_silver, read_lookup, read_table
from farelake.sources.scratch import materialize, materialize_with_metrics
from farelake.sources.storage import base_name
from farelake.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

REVISED_TABLE = "trips_revised"

# The latest revision takes precedence; `revision_id` (arrival order) breaks ties.
_PRECEDENCE = ("revised_at", "revision_id")


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each trip."""
    record = F.struct(*revisions.drop("trip_id").columns)
    latest = F.max_by(record, F.struct(*_PRECEDENCE)).alias("winner")
    return revisions.groupBy("trip_id").agg(latest).select("trip_id", "winner.*")


class RevisableSilver:
    """A silver table that supports idempotent, out-of-order merges of revisions.

    Each row stores the `revision_id` and `revised_at` of the revision that wrote it. A deleted
    trip leaves a tombstone, hidden from readers, so that a late-arriving older revision cannot
    reinsert it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path)

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._table.exists()

    def replace(self, silver: DataFrame) -> None:
        """Overwrite the table with unrevised silver rows."""
        revision_defaults = {
            "revision_id": F.lit(None).cast("long"),
            "revised_at": F.lit(None).cast("timestamp_ntz"),
            "removed": F.lit(False),
        }
        self._table.commit(silver.withColumns(revision_defaults))

    def read(self) -> DataFrame:
        """Read the current silver rows, excluding tombstones."""
        return self._table.read().filter(~F.col("removed")).drop("removed")

    def merge(
        self,
        revisions: DataFrame,
        lookup: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> int:
        """Merge revisions, rewriting only files with a revised trip; return the number applied."""
        version = self._table.version()
        target = self._table.read(version)
        updates, metrics = materialize_with_metrics(
            _filter_unapplied_revisions(revisions, target),
            "revisions",
            low=F.min("trip_id"),
            high=F.max("trip_id"),
        )
        if not metrics["rows"]:
            return 0
        revised_ids = updates.select("trip_id")

        # The range predicate lets Parquet min/max statistics skip the files of older trips.
        in_range = F.col("trip_id").between(metrics["low"], metrics["high"])
        candidates = target.filter(in_range).select("trip_id", "_metadata.file_name")
        matched = skew_join(candidates, revised_ids, ["trip_id"], "left_semi")
        affected_names = {
            name for (name,) in matched.select("file_name").distinct().collect()
        }
        files = self._table.files(version)
        affected_files = [file for file in files if base_name(file) in affected_names]
        unaffected_files = [
            file for file in files if base_name(file) not in affected_names
        ]

        existing_rows = self._table.read_parts(affected_files, version.schema)
        unchanged_rows = skew_join(existing_rows, revised_ids, ["trip_id"], "left_anti")
        rewritten = unchanged_rows.unionByName(
            _to_silver_with_tombstones(updates, lookup, rules), allowMissingColumns=True
        )
        self._table.commit(
            rewritten.to(version.schema.toNullable()), keep=unaffected_files
        )
        logger.info(
            "merged %d revisions, rewriting %d files",
            metrics["rows"],
            len(affected_files),
        )
        return metrics["rows"]


def restate_boroughs(
    silver: DataFrame, revisions: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return the borough summary before and after applying revisions, side by side."""
    latest_revisions = materialize(winning_revisions(revisions), "revisions")
    replaced = latest_revisions.select("trip_id", F.lit(True).alias("replaced"))
    common_cols = (*BOROUGH_PAIR, VENDOR, FARE)
    original = skew_join(silver, replaced, ["trip_id"], "left").select(
        *common_cols,
        F.lit(True).alias("before"),
        F.col("replaced").isNull().alias("after"),
    )
    revised = to_silver(latest_revisions.filter(~F.col("withdrawn")), lookup).select(
        *common_cols, F.lit(False).alias("before"), F.lit(True).alias("after")
    )
    flags = ("before", "after")
    return (
        filter_known_boroughs(original.unionByName(revised))
        .groupBy(*BOROUGH_PAIR)
        .agg(
            *(
                F.count(F.when(F.col(flag), F.col(VENDOR))).alias(f"trips_{flag}")
                for flag in flags
            ),
            *(
                F.avg(F.when(F.col(flag), F.col(FARE))).alias(f"average_fare_{flag}")
                for flag in flags
            ),
        )
    )


@job
def merge_trip_revisions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Create silver if needed, merge revisions into it, and return rows with their revision ID."""
    table = RevisableSilver(
        spark, get_or_create_lake(spark, lake).processed(REVISED_TABLE)
    )
    if not table.exists():
        table.replace(derive_silver(spark, data_dir, for_writing=True))
    table.merge(
        read_table(spark, data_dir, "trip_revisions"), read_lookup(spark, data_dir)
    )
    return table.read().select("trip_id", "revision_id", PICKUP_AT, FARE, *BOROUGH_PAIR)


@job
def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the revisions would change the published borough summary."""
    revisions = read_table(spark, data_dir, "trip_revisions")
    return restate_boroughs(
        derive_silver(spark, data_dir), revisions, read_lookup(spark, data_dir)
    )


def _filter_unapplied_revisions(revisions: DataFrame, target: DataFrame) -> DataFrame:
    """Return each trip's latest revision, unless `target` already has it or a newer one."""
    applied = (
        target.filter(F.col("revision_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.max(F.struct(*_PRECEDENCE)).alias("applied"))
    )
    return (
        winning_revisions(revisions)
        .join(applied, "trip_id", "left")
        .filter(F.col("applied").isNull() | (F.struct(*_PRECEDENCE) > F.col("applied")))
        .drop("applied")
    )


def _to_silver_with_tombstones(
    updates: DataFrame, lookup: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Convert valid revisions to silver rows, and withdrawn or invalid ones to tombstones."""
    is_upsert = (~F.col("withdrawn") & rules.passed()).eqNullSafe(True)
    upserts = to_silver(updates.filter(is_upsert).drop("withdrawn"), lookup, rules)
    tombstones = updates.filter(~is_upsert).select(
        "trip_id", *_PRECEDENCE, F.lit(True).alias("removed")
    )
    return upserts.withColumn("removed", F.lit(False)).unionByName(
        tombstones, allowMissingColumns=True
    )
