"""Profiling, outlier detection and drift monitoring for numeric measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions.clock import month_start
from farelake.functions.numbers import clamp, nan_to_null, to_cents
from farelake.operators.ranks import nearest_rank, values_at_ranks
from farelake.operators.salting import skew_join
from farelake.schemas import (
    FARE,
    DISTANCE_MILES,
    DURATION_MINUTES,
    PASSENGERS,
    PICKUP_AT,
    ROUTE,
    TIP,
)
from farelake.sources.dataset import read_clean_trips, read_routed_trips, read_table
from farelake.sources.scratch import materialize

MEASURES = (
    PASSENGERS,
    DISTANCE_MILES,
    FARE,
    "extra",
    TIP,
    "tolls_amount",
    "total_amount",
)

# Maps each measure monitored for drift to its (column, bin width).
DRIFT_MEASURES = {
    "fare_amount": (FARE, 5),
    "trip_distance": (DISTANCE_MILES, 1),
    "minutes": (DURATION_MINUTES, 4),
}

# Histogram bucket width used to compute exact fare quartiles.
_FARE_BAND_CENTS = 2000


def profile_columns(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute counts, min, max, mean and stddev for each floating-point column in one scan."""
    raw, value = F.col("raw"), F.col("value")
    # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
    unpivoted = df.unpivot([], list(columns), "column_name", "raw").withColumn(
        "value", nan_to_null(raw) + 0.0
    )
    # Placeholder rows with a null `value` keep every column in the profile when the input is empty.
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0.0).alias("raw")
    )
    return (
        unpivoted.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.count_if(raw.isNull()).alias("null_count"),
            F.count_if(F.isnan(raw)).alias("nan_count"),
            F.count(value).alias("value_count"),
            F.count_if(value == 0).alias("zero_count"),
            F.count_if(value < 0).alias("negative_count"),
            F.count_distinct(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
        )
    )


def flag_fare_outliers(
    trips: DataFrame, min_trips: int = 8, iqr_multiplier: float = 3
) -> DataFrame:
    """Return trips priced more than `iqr_multiplier` IQRs below their route's Q1 or above Q3."""
    cents = F.col("fare_cents")
    fares = trips.select("trip_id", *ROUTE, to_cents(F.col(FARE)).alias("fare_cents"))
    ranks = {
        "q1_cents": nearest_rank(Fraction(1, 4)),
        "q3_cents": nearest_rank(Fraction(3, 4)),
    }
    quartiles = values_at_ranks(fares, ROUTE, cents, ranks, _FARE_BAND_CENTS)
    eligible_routes = quartiles.filter(F.col("group_size") >= min_trips).drop(
        "group_size"
    )

    margin = (F.col("q3_cents") - F.col("q1_cents")) * float(iqr_multiplier)
    side = F.when(cents > F.col("q3_cents") + margin, "high").when(
        cents < F.col("q1_cents") - margin, "low"
    )
    return (
        skew_join(fares, materialize(eligible_routes, "quartiles"), ROUTE)
        .select(*fares.columns, *ranks, side.alias("side"))
        .dropna(subset="side")
    )


def monthly_drift(
    trips: DataFrame,
    measures: Mapping[str, tuple[str, float]] = DRIFT_MEASURES,
    bins: int = 21,
) -> DataFrame:
    """Compute each measure's population stability index (PSI) between consecutive pickup months.

    Out-of-range values are clamped to the first or last bin. Add-one smoothing keeps the index
    finite when a bin is empty.
    """
    bin_exprs = [
        clamp(F.floor(F.col(column) / width), 0, bins - 1).cast("int").alias(name)
        for name, (column, width) in measures.items()
    ]
    histograms = (
        trips.select(month_start(PICKUP_AT).alias("pickup_month"), *bin_exprs)
        .unpivot("pickup_month", list(measures), "measure", "bin")
        .groupBy("measure", "pickup_month", "bin")
        .count()
        .groupBy("measure", "pickup_month")
        .agg(
            F.sum("count").alias("trip_count"),
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "counts"
            ),
        )
    )

    def smoothed_share(bin_index: Column) -> Column:
        count = F.coalesce(F.try_element_at("counts", bin_index), F.lit(0))
        return (count + 1) / (F.col("trip_count") + bins)

    month_stats = F.struct("pickup_month", "trip_count", "shares")
    month_window = Window.partitionBy("measure").orderBy("pickup_month")
    month_pairs = (
        histograms.withColumn(
            "shares", F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), smoothed_share)
        )
        .withColumn("last", F.lag(month_stats).over(month_window))
        .filter(F.add_months("last.pickup_month", 1) == F.col("pickup_month"))
    )
    psi_terms = F.zip_with("shares", "last.shares", lambda p, q: (p - q) * F.log(p / q))
    return month_pairs.select(
        "measure",
        "pickup_month",
        "trip_count",
        F.col("last.trip_count").alias("previous_count"),
        F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias("drift"),
    )


@job
def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the raw trips to check a load before cleaning it."""
    return profile_columns(read_table(spark, data_dir, "trips"))


@job
def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clean trips whose fare is an outlier for their route."""
    return flag_fare_outliers(read_routed_trips(spark, data_dir))


@job
def monthly_trip_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in fares, distances and durations."""
    return monthly_drift(read_clean_trips(spark, data_dir))
