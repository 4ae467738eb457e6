"""Deterministic sampling of clean trips and sample-based estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.operators.sampling import draw, uniform
from farelake.schemas import FARE, PICKUP_AT, PICKUP_ID
from farelake.sources.dataset import read_clean_trips

SEED = 42


def estimate_hourly_stats(
    trips: DataFrame, row_id: Column, downsample_factor: int = 10, seed: int = SEED
) -> DataFrame:
    """Estimate trip count and mean fare per hour of day from a 1/`downsample_factor` sample.

    Rows are sampled by hashing `row_id`, which must be unique even across duplicate rows.
    """
    sampled_fare = F.when(uniform(seed, row_id) <= 1 / downsample_factor, F.col(FARE))
    sample_size = F.count("fare")
    return (
        trips.select(F.hour(PICKUP_AT).alias("hour_of_day"), sampled_fare.alias("fare"))
        .groupBy("hour_of_day")
        .agg(
            sample_size.alias("sampled"),
            (sample_size * downsample_factor).alias("estimated_trips"),
            F.avg("fare").alias("average_fare"),
            F.try_divide(F.stddev_samp("fare"), F.sqrt(sample_size)).alias(
                "standard_error"
            ),
        )
    )


def sample_stratified(
    df: DataFrame, stratum_col: str, per_stratum: int = 20, seed: int = SEED
) -> DataFrame:
    """Sample up to `per_stratum` rows per stratum, with weights that sum to the input row count."""
    stratum_counts = df.groupBy(F.col(stratum_col).alias("_stratum")).agg(
        F.count("*").alias("stratum_rows")
    )
    sampled = draw(df, per_stratum, seed, [stratum_col]).withColumn(
        "draw_no",
        F.row_number().over(Window.partitionBy(stratum_col).orderBy("ticket")),
    )
    stratum_size = F.col("stratum_rows")
    return sampled.join(
        stratum_counts, F.col(stratum_col).eqNullSafe(F.col("_stratum"))
    ).select(
        stratum_col,
        "draw_no",
        *df.drop(stratum_col).columns,
        stratum_size,
        (stratum_size / F.least(stratum_size, F.lit(per_stratum))).alias("weight"),
    )


@job
def sampled_hourly_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly trips and fares from a 10% sample of clean trips, with standard errors."""
    row_id = F.struct("trip_id", "_metadata.file_name", "_metadata.row_index")
    return estimate_hourly_stats(read_clean_trips(spark, data_dir), row_id)


@job
def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 clean trips per pickup zone, with sampling weights."""
    return sample_stratified(
        read_clean_trips(spark, data_dir).select(PICKUP_ID, "trip_id", FARE), PICKUP_ID
    )
