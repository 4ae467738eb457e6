"""CSV I/O for the current zone lookup and its dated editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.zones import normalize_lookup
from farelake.sources.csv_files import read_csv_cells, read_csv_header

EDITION_HEADER = ("LocationID", "Borough", "Zone", "service_zone")


def read_zone_file(spark: SparkSession, path: str, *extra_paths: str) -> DataFrame:
    """Read a lookup file using its header. Columns beyond the required three are kept as strings."""
    return normalize_lookup(
        read_csv_cells(spark, [path, *extra_paths], read_csv_header(spark, path))
    )


def write_edition_files(editions_df: DataFrame, folder: str) -> None:
    """Write each edition's `csv_text` to a new folder, partitioned by `edition_date`."""
    editions_df.select("edition_date", "csv_text").write.partitionBy(
        "edition_date"
    ).text(folder)


def read_edition_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lookup rows from every partition, including the `edition_date` column."""
    raw_df = read_csv_cells(spark, [folder], EDITION_HEADER)
    # Spark cannot infer the partition column when the folder has no partitions.
    edition_date = (
        F.col("edition_date") if "edition_date" in raw_df.columns else F.lit(None)
    )
    return normalize_lookup(
        raw_df.select(edition_date.cast("date").alias("edition_date"), *EDITION_HEADER)
    )
