"""Find trips that could have shared a taxi, without a pairwise self-join.

A trip is shareable if its party and the smallest party among other trips departing around the same
time fit in one taxi. Each departure therefore needs only three values from its time window: the
smallest party size, that party's trip id, and the smallest party size of any other trip. Time is
bucketed into blocks of a few seconds. A window then consists of whole blocks, each pre-aggregated
to one row, plus a prefix of a later block and a suffix of an earlier one, which are covered by a
forward and a backward cumulative scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions import clock
from farelake.operators.salting import skew_join
from farelake.schemas import DISTANCE_MILES, PASSENGERS, PICKUP_AT, ROUTE
from farelake.sources.dataset import read_routed_trips
from farelake.sources.scratch import materialize

_DEPARTURE_KEYS = (*ROUTE, "at", "party")
_BLOCK_KEYS = ("block", *ROUTE)
_MAX_BLOCK_MICROS = 10 * clock.SECOND


def count_shareable_trips(
    trips: DataFrame, tolerance_seconds: int = 300, capacity: int = 6
) -> DataFrame:
    """Compute the trip count, shareable trip count and shareable miles for each route."""
    trip_rows = trips.select(
        *ROUTE,
        clock.to_micros(PICKUP_AT).alias("at"),
        F.col(PASSENGERS).alias("party"),
        "trip_id",
        F.lit(1).alias("trips"),
        F.col(DISTANCE_MILES).alias("miles"),
    )
    departures = trip_rows.groupBy(*_DEPARTURE_KEYS).agg(
        F.sum("trips").alias("trips"),
        F.sum("miles").alias("miles"),
        F.min("trip_id").alias("lowest_id"),
        F.max("trip_id").alias("highest_id"),
    )
    flagged = _flag_shareable(departures, tolerance_seconds * clock.SECOND, capacity)

    # A departure with multiple trips is unresolved if its only partner is one of those trips.
    # Resolve these row by row; aggregate all other departures to per-route totals.
    is_unresolved = F.col("shareable").isNull()
    detail_cols = [
        F.when(is_unresolved, F.col(name)).alias(name)
        for name in ("at", "party", "partner")
    ]
    totals = materialize(
        flagged.groupBy(*ROUTE, "shareable", *detail_cols).agg(
            F.sum("trips").alias("trips"), F.sum("miles").alias("miles")
        ),
        "shareable",
    )
    unresolved = totals.filter(is_unresolved).select(*_DEPARTURE_KEYS, "partner")
    resolved = skew_join(trip_rows, unresolved, _DEPARTURE_KEYS).withColumn(
        "shareable", F.col("trip_id") != F.col("partner")
    )
    is_shareable = F.col("shareable")
    return (
        totals.filter(~is_unresolved)
        .unionByName(resolved.drop("trip_id"))
        .groupBy(*ROUTE)
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum(F.when(is_shareable, F.col("trips")).otherwise(0)).alias("shareable"),
            F.sum(F.when(is_shareable, F.col("miles")).otherwise(0.0)).alias(
                "shareable_miles"
            ),
        )
    )


@job
def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per route that could have pooled with another departing within five minutes."""
    return count_shareable_trips(read_routed_trips(spark, data_dir))


def _flag_shareable(
    departures: DataFrame, tolerance_micros: int, capacity: int
) -> DataFrame:
    """Add a `shareable` flag; null means all rows are shareable except those of trip `partner`."""
    # Each block contains its own departures (side 0) plus replicas from the blocks one tolerance
    # interval earlier (-1) and later (1).
    block_width = (
        math.gcd(tolerance_micros, _MAX_BLOCK_MICROS) if tolerance_micros else 1
    )
    block = clock.floor_to_bucket(F.col("at"), block_width)
    df = departures.withColumn("side", F.explode(F.lit([-1, 0, 1])))
    df = df.withColumn("block", block - F.col("side").cast("long") * tolerance_micros)
    for output_col, direction in (("ahead", 1), ("behind", -1)):
        df = _with_partner_candidates(
            df, output_col, direction, tolerance_micros, capacity
        )
        df = df.filter(F.col("side") != direction)
    nearby = _aggregate_nearby_blocks(
        departures.withColumn("block", block), max(tolerance_micros - block_width, 0)
    )
    df = df.join(nearby, list(_BLOCK_KEYS))

    nearby_partner = F.when(
        F.col("party") + F.col("smallest") <= capacity, F.col("owner")
    )
    candidate_ids = (nearby_partner, F.col("ahead.partner"), F.col("behind.partner"))
    partner_id = F.least(*candidate_ids)
    has_multiple_partners = (
        (F.col("party") + F.col("second") <= capacity)
        | F.col("ahead.several")
        | F.col("behind.several")
        | (partner_id != F.greatest(*candidate_ids))
    )
    min_id = F.col("lowest_id")
    max_id = F.col("highest_id")
    all_shareable = has_multiple_partners | ~partner_id.between(min_id, max_id)
    none_shareable = partner_id.isNull() | (min_id == max_id)
    is_shareable = F.when(all_shareable, True).when(none_shareable, False)
    return df.withColumns({"shareable": is_shareable, "partner": partner_id})


def _aggregate_nearby_blocks(departures: DataFrame, radius_micros: int) -> DataFrame:
    """Find the two smallest parties of distinct trips across blocks within `radius_micros`.

    Returns the minimum party size (`smallest`), its trip id (`owner`) and the minimum among other
    trips (`second`). The range window has one row per route and block, so its partition size is
    bounded by the time span regardless of trip volume.
    """
    min_party_id = F.min_by("lowest_id", "party").over(Window.partitionBy(*_BLOCK_KEYS))
    has_other_trip = (F.col("lowest_id") != F.col("owner")) | (
        F.col("highest_id") != F.col("owner")
    )
    summary = F.struct(
        F.min("party").alias("smallest"),
        F.min("owner").alias("owner"),
        F.min(F.when(has_other_trip, F.col("party"))).alias("second"),
    )
    blocks = (
        departures.withColumn("owner", min_party_id)
        .groupBy(*_BLOCK_KEYS)
        .agg(summary.alias("summary"))
    )
    range_window = (
        Window.partitionBy(*ROUTE)
        .orderBy("block")
        .rangeBetween(-radius_micros, radius_micros)
    )
    nearby = blocks.withColumn("near", F.collect_list("summary").over(range_window))

    def get_min_other_party(block: Column) -> Column:
        return F.when(block.owner == F.col("best.owner"), block.second).otherwise(
            block.smallest
        )

    second_smallest = F.array_min(F.transform("near", get_min_other_party)).alias(
        "second"
    )
    return nearby.withColumn("best", F.array_min("near")).select(
        *_BLOCK_KEYS, "best.smallest", "best.owner", second_smallest
    )


def _with_partner_candidates(
    df: DataFrame, output_col: str, direction: int, tolerance_micros: int, capacity: int
) -> DataFrame:
    """Scan for partners in each departure's block and up to `tolerance_micros` away in `direction`.

    Adds the struct `output_col` with the trip id of the smallest party if it fits (`partner`) and
    whether a second trip also qualifies (`several`).
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("position")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    range_window = block_window.rangeBetween(
        Window.unboundedPreceding, tolerance_micros
    )
    candidate_size = F.when(F.col("side") != -direction, F.col("party"))
    trip_id = F.col("lowest_id")
    min_party_size = F.min(candidate_size)
    min_party_id = F.min_by(trip_id, candidate_size)

    def fits_capacity(party_size: Column) -> Column:
        return F.col("party") + party_size <= capacity

    # For any two distinct trips, the larger party is a candidate for the second smallest.
    runner_up = F.when(
        candidate_size.isNull() | (trip_id < F.col("highest_id")), candidate_size
    ).when(
        min_party_id.over(preceding_window) != trip_id,
        F.greatest(min_party_size.over(preceding_window), candidate_size),
    )
    scanned = df.withColumn("position", F.col("at") * direction).withColumns(
        {
            "partner": F.when(
                fits_capacity(min_party_size.over(range_window)),
                min_party_id.over(range_window),
            ),
            "runner_up": runner_up,
        }
    )
    partners = F.struct(
        "partner", fits_capacity(F.min("runner_up").over(range_window)).alias("several")
    )
    return scanned.select(*df.columns, partners.alias(output_col))
