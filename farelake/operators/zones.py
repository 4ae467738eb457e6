"""Normalize the zone lookup and join it to trips on pickup and dropoff location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.reuse import built_once
from farelake.operators.sizing import broadcast_if_small
from farelake.schemas import DROPOFF_ID, PICKUP_ID, ZONES_SCHEMA, conform_to_schema

# Tokens that CSV tools commonly write for a missing value; must match the whole field exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maps the source lookup's headers to their column names in the lake.
LOOKUP_COLUMN_MAPPING = {"LocationID": "zone_id", "Borough": "borough", "Zone": "zone"}

# (column prefix, join key, suffix for extra lookup columns) for pickup and dropoff.
TRIP_ENDS = (("pickup", PICKUP_ID, "_x"), ("dropoff", DROPOFF_ID, "_y"))


def normalize_lookup(zones: DataFrame) -> DataFrame:
    """Cast and rename the raw lookup columns, and replace missing-value tokens with null.

    Strings are neither trimmed nor case-folded. Non-integer IDs become null.
    """
    column_exprs = {
        name: _null_if_missing(name)
        for name, dtype in zones.dtypes
        if dtype == "string"
    }
    if "LocationID" in column_exprs:
        raw_id = F.col("LocationID")
        column_exprs["LocationID"] = F.when(
            raw_id.rlike(r"\A[+-]?\d+\z"), raw_id.try_cast("long")
        )
    typed = conform_to_schema(
        zones.withColumns(column_exprs), ZONES_SCHEMA, "the zone lookup"
    )
    return typed.withColumnsRenamed(LOOKUP_COLUMN_MAPPING)


def with_zones(
    trips: DataFrame, lookup: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Add `pickup_borough`, `pickup_zone`, `dropoff_borough` and `dropoff_zone`.

    Uses null-safe left joins: unmatched trips are kept, null IDs match each other, and duplicate
    lookup IDs fan out their trips. Extra lookup columns are included with the suffix `_x` for
    pickup and `_y` for dropoff. `also_on` lists additional join keys.
    """
    attributes = [name for name in lookup.columns if name not in ("zone_id", *also_on)]
    lookup = broadcast_if_small(
        lookup.select("zone_id", *also_on, *map("`{}`".format, attributes))
    )
    for prefix, id_column, suffix in TRIP_ENDS:
        join_keys = {f"_lookup_{name}": name for name in (id_column, *also_on)}
        aliases = [
            f"{prefix}_{a}" if a in ("borough", "zone") else a + suffix
            for a in attributes
        ]
        conditions = [
            F.col(left).eqNullSafe(F.col(right)) for right, left in join_keys.items()
        ]
        trips = trips.join(lookup.toDF(*join_keys, *aliases), conditions, "left").drop(
            *join_keys
        )
    return trips


def count_lookup_entries(lookup: DataFrame) -> DataFrame:
    """Count the rows (`lookup_rows`) and non-null boroughs (`boroughs`) for each `zone_id`."""
    return lookup.groupBy("zone_id").agg(
        F.count("*").alias("lookup_rows"), F.count("borough").alias("boroughs")
    )


@built_once
def _null_if_missing(name: str) -> Column:
    column = F.col(f"`{name}`")
    return F.when(~column.isin(*MISSING_TOKENS), column)
