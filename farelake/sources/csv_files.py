"""Standard CSV I/O: header row, doubled quotes, multiline quoted fields, and no trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from farelake.schemas import struct
from farelake.sources.storage import ManagedFolder, Storage, literal

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A field may start with a quoted section; only that section can contain commas or line breaks.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?:\A\ufeff)?+({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files, with nulls as empty fields."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def write_csv_file(df: DataFrame, path: str, sort_columns: Sequence[Column]) -> None:
    """Write a summary as a single sorted CSV file, overwriting any existing file.

    A single task writes it, so use this only for low-cardinality results, such as hours or boroughs.
    The existing file stays in place until the new one has been computed.
    """
    storage = Storage(df.sparkSession)
    parent = storage.qualified(path).rpartition("/")[0]
    with ManagedFolder(storage, parent, "_draft") as staging_dir:
        write_csv_folder(
            df.repartition(1).sortWithinPartitions(*sort_columns), staging_dir
        )
        (part_file,) = storage.matching(staging_dir, "part-*")
        storage.copy(part_file, path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file written by `write_csv_file`. Fails on a header mismatch or malformed record."""
    strict_options = {"lineSep": "\n", "mode": "FAILFAST", "enforceSchema": False}
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(literal(path))
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file."""
    return spark.read.options(**_CSV_OPTIONS).csv(literal(path)).columns


def read_csv_cells(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str]
) -> DataFrame:
    """Read third-party CSV files as string columns, matched to `header` by position.

    Empty and missing fields become null. Extra fields, blank lines and a byte-order mark are
    ignored. Partition columns from `name=value` folders are included.
    """
    # Spark's reader assumes one line ending per file and also normalizes it inside quoted fields.
    # Split each file into records first instead; that step cannot be parallelized anyway.
    files = spark.read.text([literal(path) for path in paths], wholetext=True)
    records = F.array_remove(F.regexp_extract_all("value", F.lit(_RECORD_PATTERN)), "")
    indexed_records = files.select(
        "*", F.posexplode(records).alias("_number", "_record")
    ).drop("value")
    schema = struct(**dict.fromkeys(header, StringType())).toDDL()
    fields = F.from_csv("_record", schema, {"escape": _CSV_OPTIONS["escape"]})
    partition_columns = files.drop("value").columns
    return indexed_records.filter("_number > 0").select(
        F.inline(F.array(fields)), *partition_columns
    )
