"""Tests for CSV I/O, download landing and schema drift in trip files."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from farelake.plans.editions import with_edition_zones
from farelake.plans.ingest import (
    LOADED_FILES_TABLE,
    downloads_to_gold,
    read_trip_files,
    validate_trip_files,
)
from farelake.schemas import PICKUP_AT, SchemaError
from farelake.session import overridden
from farelake.sources import trip_files
from farelake.sources.csv_files import read_csv, read_csv_cells, write_csv_file
from farelake.sources.landing import FAILED_DOWNLOADS, land_downloads
from farelake.sources.objects import S3_SETTINGS_PATTERN, ObjectStore
from farelake.sources.storage import Storage
from farelake.sources.trip_files import LOADED_COLUMNS
from farelake.sources.zone_files import (
    read_edition_files,
    read_zone_file,
    write_edition_files,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.records import (
    NAN,
    make_arrow_table,
    download,
    make_df,
    to_parquet_bytes,
    trip,
    write_tables,
    zone,
)

HEADER = "LocationID,Borough,Zone,service_zone"


def test_read_csv_cells_matches_stdlib_csv(spark, tmp_path):
    rng = random.Random(3)
    tokens = ("a", "é", " ", ",", '"', "\\", "#", "\n", "\r\n", "\r")
    records = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(400)
    ]
    records += [["x", "y", "z"], ["a", "b", "c\r"]]
    path = tmp_path / "cells.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        for record in [[], ["x", "y", "z"], *records[:9], [], [], *records[9:]]:
            quoting = rng.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL))
            line_ending = rng.choice(("\n", "\r\n")) if record else "\r\n"
            csv.writer(file, quoting=quoting, lineterminator=line_ending).writerow(
                record
            )
    expected = [
        tuple(cell or None for cell in [*record, "", ""][:3]) for record in records
    ]
    assert collect_rows(read_csv_cells(spark, [str(path)], ["x", "y", "z"])) == expected


def test_csv_round_trip_preserves_values_and_sort_order(spark, tmp_path):
    names = [" padded ", 'a "b", c', "two\r\nlines\\", None]
    rows = list(zip([1, 2, 3, 4], names, [0.1, None, 1e-9, NAN], strict=True))
    summary_df = spark.createDataFrame(rows, "place int, name string, mean double")
    path = str(tmp_path / "summary.csv")
    write_csv_file(summary_df, path, [F.desc("place")])
    actual = collect_rows(read_csv(spark, path, summary_df.schema))
    assert [place for place, *_ in actual] == [4, 3, 2, 1]
    assert_same_rows(actual, rows)


def test_zone_lookup_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        'Zone,LocationID,Borough\nNone,7,"N/A"\nnone,7.0, N/A\nUnknown,NA,\n'
    )
    assert_same_rows(
        read_zone_file(spark, str(path)).select("zone_id", "borough", "zone"),
        [(7, None, None), (None, " N/A", "none"), (None, None, "Unknown")],
    )
    path.write_text("LocationID,Zone\n1,A\n")
    with pytest.raises(SchemaError, match="Borough"):
        read_zone_file(spark, str(path))


def test_trips_join_zone_edition_as_of_pickup_date_even_if_empty(spark, tmp_path):
    csv_by_day = {
        10: f"{HEADER}\n1,Old\n",
        20: f"{HEADER}\r\n1,New,,,extra\r\n",
        30: HEADER,
    }
    editions = [
        {"edition_date": dt.date(2023, 1, day), "csv_text": csv_by_day[day]}
        for day in csv_by_day
    ]
    editions_dir = str(tmp_path / "editions")
    write_edition_files(make_df(spark, "zone_editions", editions), editions_dir)
    assert read_edition_files(spark, editions_dir).count() == 2

    trips = [
        trip(day, pickup=f"2023-01-{day:02d} 23:59") for day in (1, 19, 20, 29, 30)
    ]
    enriched_df = with_edition_zones(make_df(spark, "trips", trips), editions_dir)
    assert_same_rows(
        enriched_df.select("trip_id", F.day("edition_date"), "pickup_borough"),
        [
            (1, 10, "Old"),
            (19, 10, "Old"),
            (20, 20, "New"),
            (29, 20, "New"),
            (30, 30, None),
        ],
    )


def test_landing_overwrites_on_success_and_keeps_existing_file_on_failure(
    spark, lake, caplog
):
    first_batch = [download(1, "a b+.gz", b"old"), download(2, "b", b"kept")]
    land_downloads(make_df(spark, "source_files", first_batch), lake.bronze)
    second_batch = [
        *(download(3, "a b+.gz", b"stale"), download(4, "a b+.gz", b"new")),
        *(download(5, "a b+.gz", b"error page", 503), download(6, "b", None, None)),
        *(download(7, "c", None), download(8, "../outside", b"x")),
    ]
    manifest_df = land_downloads(
        make_df(spark, "source_files", second_batch), lake.bronze
    )

    assert_same_rows(
        manifest_df,
        [
            ("a b+.gz", "raw/a b+.gz", 3, hashlib.sha256(b"new").hexdigest(), 1),
            ("b", None, None, None, 1),
            ("c", "raw/c", 0, hashlib.sha256(b"").hexdigest(), 0),
            ("../outside", None, None, None, 1),
        ],
    )
    landed_files = {
        file.name: file.read_bytes() for file in Path(lake.bronze, "raw").iterdir()
    }
    assert landed_files == {"a b+.gz": b"new", "b": b"kept", "c": b""}
    assert not Path(lake.bronze, "outside").exists()
    errors_df = spark.read.parquet(f"{lake.bronze}/{FAILED_DOWNLOADS}").select(
        "fetch_id", "error"
    )
    assert_same_rows(
        errors_df, [(5, "http_error"), (6, "no_answer"), (8, "unsafe_name")]
    )
    assert "3 downloads failed" in caplog.text


def test_truncated_download_keeps_existing_file(tmp_path, monkeypatch):
    class TruncatedResponse(io.BytesIO):
        length = 5

    monkeypatch.setattr(
        "urllib.request.urlopen", lambda url, timeout: TruncatedResponse(b"half")
    )
    target, store = tmp_path / "file", ObjectStore()
    target.write_bytes(b"whole")
    with pytest.raises(OSError, match="cut off"):
        store.put(f"file:{target}", store.open("https://files.example.invalid/file"))
    assert target.read_bytes() == b"whole"


def make_schema_drift_files() -> dict[str, tuple[bytes | None, str, str | None]]:
    """Map file names to (body, expected verdict, invalid columns). Corrupt files are synthetic."""
    table = make_arrow_table("trips", [trip(1, tip=NAN), trip(1, tip=NAN)])

    def serialize_with_columns(**columns: pa.ChunkedArray) -> bytes:
        return to_parquet_bytes(
            pa.table({name: table[name] for name in table.column_names} | columns)
        )

    valid_body = to_parquet_bytes(table)
    narrow_types_body = serialize_with_columns(
        VendorID=table["VendorID"].cast(pa.int32()),
        passenger_count=table["passenger_count"].cast(pa.uint8()),
        tpep_pickup_datetime=table[PICKUP_AT].cast(pa.timestamp("ns")),
        vendorid=table["trip_distance"],
    )
    tz_aware_body = serialize_with_columns(
        tpep_pickup_datetime=pc.assume_timezone(table[PICKUP_AT], "+02:00")
    )
    wrong_types_body = serialize_with_columns(
        fare_amount=table["store_and_fwd_flag"], VendorID=table["trip_distance"]
    )
    renamed_table = table.rename_columns({"VendorID": "vendorid"}).drop_columns(
        "tip_amount"
    )
    return {
        "whole": (valid_body, "ok", None),
        "reordered": (
            to_parquet_bytes(table.select(sorted(table.column_names))),
            "ok",
            None,
        ),
        "narrow": (narrow_types_body, "ok", None),
        "zoned": (tz_aware_body, "ok", None),
        "minimal": (
            to_parquet_bytes(table.drop_columns(["trip_id", "total_amount"])),
            "ok",
            None,
        ),
        "renamed": (
            to_parquet_bytes(renamed_table),
            "missing_columns",
            "VendorID,tip_amount",
        ),
        "mistyped": (wrong_types_body, "wrong_types", "VendorID,fare_amount"),
        "cut off": (valid_body[:-9], "unreadable", None),
        "damaged": (
            valid_body[:4] + b"\xff" * 60 + valid_body[64:],
            "unreadable",
            None,
        ),
        "page": (b"<html>Not found</html>", "unreadable", None),
        "empty": (b"", "unreadable", None),
        "null": (None, "unreadable", None),
    }


def test_validates_every_file_and_loads_only_valid_files(spark, tmp_path):
    files = make_schema_drift_files()
    downloads = [
        download(fetch_id, name, files[name][0]) for fetch_id, name in enumerate(files)
    ]
    downloads += [
        download(-1, "page", files["whole"][0]),
        download(50, "whole", b"", 404),
        download(51, "no rows", to_parquet_bytes(make_arrow_table("trips", []))),
    ]
    data_dir = write_tables(tmp_path, source_files=downloads)

    expected_verdicts = [
        (name, verdict, invalid_columns, None if verdict == "unreadable" else 2)
        for name, (_, verdict, invalid_columns) in files.items()
    ]
    expected_verdicts += [("page", "ok", None, 2), ("no rows", "ok", None, 0)]
    assert_same_rows(
        validate_trip_files(spark, data_dir).drop("fetch_id"), expected_verdicts
    )

    values = [trip(1, tip=None)[name] for name in LOADED_COLUMNS.names]
    expected_rows = [
        (name, *values) for name in ("whole", "reordered", "narrow", "zoned")
    ]
    expected_rows.append(("minimal", None, *values[1:-1], None))
    assert_same_rows(read_trip_files(spark, data_dir), expected_rows * 2)


def test_landed_files_are_loaded_or_recorded_as_skipped_regardless_of_name(
    spark, tmp_path, lake
):
    files = make_schema_drift_files()
    valid_files = ("a.parquet", "B.PARQUET", "_c", ".d", "2023/e.parq", "f [1]+%20")
    bodies = dict.fromkeys(valid_files, files["whole"][0])
    bodies |= {name: files[name][0] for name in ("mistyped", "cut off", "empty")}
    downloads = [
        download(fetch_id, *file) for fetch_id, file in enumerate(bodies.items())
    ]
    summary_df = downloads_to_gold(
        spark, write_tables(tmp_path, source_files=downloads), lake
    )
    assert collect_rows(summary_df) == [(10, 2 * len(valid_files), 10, 10)]
    skipped_df = spark.read.parquet(
        f"{lake.bronze}/{LOADED_FILES_TABLE}/outcome=skipped"
    )
    assert dict(collect_rows(skipped_df.select("file_name", "reason"))) == {
        "mistyped": "wrong_types: VendorID,fare_amount",
        "cut off": "unreadable",
        "empty": "unreadable",
    }


def test_file_validation_propagates_memory_errors(monkeypatch):
    monkeypatch.setattr(
        pq.ParquetFile, "iter_batches", Mock(side_effect=pa.ArrowMemoryError)
    )
    with pytest.raises(MemoryError):
        trip_files._validate_file(make_schema_drift_files()["whole"][0])


def test_object_store_uses_session_s3_settings(spark, monkeypatch):
    # The endpoint and credentials are dummy values.
    settings = {
        "fs.s3a.endpoint": "store.example.invalid:9000",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.access.key": "anyone",
        "fs.s3a.secret.key": "made-up",
        "fs.s3a.bucket.bronze.access.key": "ingestion",
    }
    with overridden(spark, settings):
        store = ObjectStore(Storage(spark).settings(S3_SETTINGS_PATTERN))
    monkeypatch.setattr("pyarrow.fs.S3FileSystem", mock_s3 := Mock())
    store.open("s3a://bronze/raw/a b")
    mock_s3.assert_called_once_with(
        access_key="ingestion",
        secret_key="made-up",
        session_token=None,
        region=None,
        endpoint_override="store.example.invalid:9000",
        scheme="http",
        force_virtual_addressing=False,
    )
    mock_s3().open_input_stream.assert_called_once_with(
        "bronze/raw/a b", compression=None
    )


def test_loaded_fares_match_source_files(spark, sample_dir):
    verdicts = dict(
        collect_rows(
            validate_trip_files(spark, sample_dir).select("fetch_id", "verdict")
        )
    )
    downloads = (
        pq.read_table(f"{sample_dir}/source_files.parquet")
        .sort_by("fetch_id")
        .to_pylist()
    )
    latest_downloads = {
        row["file_name"]: row for row in downloads if row["fetch_id"] in verdicts
    }
    expected = [
        (name, fare if fare == fare else None)
        for name, row in latest_downloads.items()
        if verdicts[row["fetch_id"]] == "ok"
        for fare in pq.read_table(io.BytesIO(row["body"]))["fare_amount"].to_pylist()
    ]
    assert expected
    loaded_df = read_trip_files(spark, sample_dir)
    assert_same_rows(loaded_df.select("file_name", "fare_amount"), expected)
