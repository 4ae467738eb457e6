"""Column names and declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

VENDOR = "VendorID"
PICKUP_AT = "tpep_pickup_datetime"
DROPOFF_AT = "tpep_dropoff_datetime"
PICKUP_ID = "PULocationID"
DROPOFF_ID = "DOLocationID"
PASSENGERS = "passenger_count"
DISTANCE_MILES = "trip_distance"
PAYMENT = "payment_type"
FARE = "fare_amount"
TIP = "tip_amount"
DURATION_MINUTES = "trip_duration_minutes"
SPEED = "average_speed_mph"

ROUTE = (PICKUP_ID, DROPOFF_ID)
BOROUGH_PAIR = ("pickup_borough", "dropoff_borough")


class SchemaError(ValueError):
    """Raised when an input is missing required columns."""


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


TRIPS_SCHEMA = struct(
    trip_id=LongType(),
    VendorID=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=DoubleType(),
    trip_distance=DoubleType(),
    store_and_fwd_flag=StringType(),
    PULocationID=LongType(),
    DOLocationID=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    total_amount=DoubleType(),
    delivery_date=DateType(),
)

# Columns needed to compute silver and gold. All other trip columns are only passed through.
REQUIRED_TRIP_COLUMNS = select_fields(
    TRIPS_SCHEMA,
    (
        VENDOR,
        PICKUP_AT,
        DROPOFF_AT,
        PASSENGERS,
        DISTANCE_MILES,
        *ROUTE,
        PAYMENT,
        FARE,
        TIP,
    ),
)

ZONES_SCHEMA = struct(LocationID=LongType(), Borough=StringType(), Zone=StringType())

MESSAGES_SCHEMA = struct(
    msg_offset=LongType(), sent_at=TimestampNTZType(), payload=BinaryType()
)

REVISION_METADATA_SCHEMA = struct(
    revision_id=LongType(), revised_at=TimestampNTZType(), withdrawn=BooleanType()
)
REVISIONS_SCHEMA = StructType([*REVISION_METADATA_SCHEMA, *TRIPS_SCHEMA])

TEXT_TRIPS_SCHEMA = StructType(
    [
        (
            StructField(field.name, StringType())
            if field.name in (PICKUP_AT, DROPOFF_AT)
            else field
        )
        for field in (TRIPS_SCHEMA["trip_id"], *REQUIRED_TRIP_COLUMNS)
    ]
)

DOWNLOADS_SCHEMA = struct(
    fetch_id=LongType(),
    file_name=StringType(),
    url=StringType(),
    http_status=IntegerType(),
    body=BinaryType(),
)

ZONE_EDITIONS_SCHEMA = struct(edition_date=DateType(), csv_text=StringType())

COUNTERS_SCHEMA = struct(counter_key=StringType(), counter_value=StringType())


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Validate that the columns of `schema` exist and cast them; other columns pass through.

    Raises `SchemaError` with `source_name` and the missing columns before any data is processed.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in actual_types]
    if missing:
        raise SchemaError(f"{source_name} lacks required columns: {', '.join(missing)}")
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in schema
        if actual_types[field.name] != field.dataType
    }
    return df.withColumns(casts) if casts else df
