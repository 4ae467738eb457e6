"""Builders for small, synthetic input tables."""

from __future__ import annotations

import datetime as dt
import io
import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from farelake import schemas
from farelake.operators.cleaning import filter_valid_trips
from farelake.operators.zones import normalize_lookup
from farelake.sources.dataset import TABLE_SCHEMAS

NAN = float("nan")
SCHEMAS = {
    **TABLE_SCHEMAS,
    "zones": StructType(
        [*schemas.ZONES_SCHEMA, *schemas.struct(service_zone=StringType())]
    ),
}


def at(text: str) -> dt.datetime:
    """Parse a naive ISO timestamp, defaulting the date to 2023-01-10 if only a time is given."""
    return dt.datetime.fromisoformat(text if "-" in text else f"2023-01-10 {text}")


def zone(
    zone_id: int | None,
    borough: str | None,
    name: str | None,
    service_zone: str = "Core",
) -> dict:
    return {
        "LocationID": zone_id,
        "Borough": borough,
        "Zone": name,
        "service_zone": service_zone,
    }


ZONES = (
    zone(1, "Alpha", 'A "one", north', "Yellow"),
    zone(2, "Beta", "B1", "Boro"),
    zone(3, "Unknown", "N/A", "N/A"),
    zone(4, "N/A", "Outside", "N/A"),
)


def trip(
    trip_id: int = 1,
    *,
    vendor: int | None = 1,
    pickup: dt.datetime | str | None = "10:00:00",
    seconds: float | None = 600,
    passengers: float | None = 1,
    miles: float | None = 2,
    route: tuple[int | None, int | None] = (1, 2),
    payment: int | None = 1,
    fare: float | None = 10,
    tip: float | None = 1,
    delivered: dt.date | str = "2023-01-11",
) -> dict:
    """Build a trip record. The defaults produce a valid trip."""
    pickup = at(pickup) if isinstance(pickup, str) else pickup
    dropoff = (
        None if None in (pickup, seconds) else pickup + dt.timedelta(seconds=seconds)
    )
    return {
        "trip_id": trip_id,
        "VendorID": vendor,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": passengers,
        "trip_distance": miles,
        "store_and_fwd_flag": "N",
        "PULocationID": route[0],
        "DOLocationID": route[1],
        "payment_type": payment,
        "fare_amount": fare,
        "extra": 0.0,
        "tip_amount": tip,
        "tolls_amount": 0.0,
        "total_amount": fare,
        "delivery_date": dt.date.fromisoformat(str(delivered)),
    }


def revision(
    revision_id: int, revised_at: dt.datetime | str, record: dict, withdrawn=False
) -> dict:
    if withdrawn:
        record = {column: record[column] for column in ("trip_id", "delivery_date")}
    revised_at = at(revised_at) if isinstance(revised_at, str) else revised_at
    return {
        "revision_id": revision_id,
        "revised_at": revised_at,
        "withdrawn": withdrawn,
        **record,
    }


def raw_message(
    offset: int, payload: bytes | None, sent_at: dt.datetime | str = "10:00:00"
) -> dict:
    sent_at = at(sent_at) if isinstance(sent_at, str) else sent_at
    return {"msg_offset": offset, "sent_at": sent_at, "payload": payload}


def message(
    offset: int, sent_at: dt.datetime | str = "10:00:00", vendor=1, fare=10, **fields
) -> dict:
    """Build a message with a JSON payload. The defaults produce a valid message."""
    body = {"VendorID": vendor, "fare_amount": fare, **fields}
    return raw_message(
        offset, json.dumps(body, default=dt.datetime.isoformat).encode(), sent_at
    )


def download(
    fetch_id: int, file_name: str, body: bytes | None, status: int | None = 200
) -> dict:
    url = f"https://files.example.invalid/{fetch_id}"
    return dict(
        fetch_id=fetch_id, file_name=file_name, url=url, http_status=status, body=body
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def to_parquet_bytes(table: pa.Table) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    return buffer.getvalue()


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_clean_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return filter_valid_trips(make_df(spark, "trips", trips))


def make_lookup_df(spark: SparkSession, zones: Iterable[dict] = ZONES) -> DataFrame:
    return normalize_lookup(make_df(spark, "zones", zones))


def add_file(folder: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Write `rows` to a new Parquet part file in `folder` and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    part_index = len(list(folder.glob("*.parquet")))
    pq.write_table(
        make_arrow_table(table_name, rows), folder / f"part-{part_index:03d}.parquet"
    )
    return str(folder)


def write_tables(folder: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Write all input tables to `folder`. `zones` defaults to `ZONES`, the others to empty."""
    tables.setdefault("zones", ZONES)
    for table_name in SCHEMAS:
        for part in range(files):
            add_file(
                folder / f"{table_name}.parquet",
                table_name,
                tables.get(table_name, ())[part::files],
            )
    return str(folder)
