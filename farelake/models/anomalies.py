"""Anomaly detection for trips that pass the cleaning rules.

Four signals are each compared with a baseline for their context:

* `distance`: miles, among trips on the same route;
* `duration`: minutes per mile, among trips of similar distance in the same traffic hour;
* `fare`: dollars per mile, among trips of similar distance and duration;
* `tip`: tip as a fraction of the fare, among trips with the same payment type.

Baselines use the median and a quantile-based spread, both of which are robust to outliers.
Contexts with too few trips fall back to the global baseline.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions.numbers import clamp, round_to_step
from farelake.functions.trips import tip_percentage
from farelake.models.predictors import traffic_hour
from farelake.operators.sizing import broadcast_if_small
from farelake.plans.lake import Lake, get_or_create_lake
from farelake.schemas import FARE, DISTANCE_MILES, DURATION_MINUTES, PAYMENT, ROUTE, TIP
from farelake.sources.dataset import read_clean_trips
from farelake.sources.scratch import store

# Signals are log-scaled and binned in 2% steps; the spread is floored at 10%.
_BIN_WIDTH = 0.02
_MIN_SPREAD = 0.1

# Exceeds the log of any finite double, so only infinite fares or tips are clamped.
_INFINITE_SIGNAL_CAP = 1000

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def fit_baselines(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Compute `centre` and `spread` per `signal` and `context` (null for the global baseline).

    Quantiles are computed from histograms, so their cost does not grow with a context's row count.
    """
    observations = [
        F.struct(
            F.lit(name).alias("signal"),
            context.alias("context"),
            round_to_step(value, _BIN_WIDTH).alias("value"),
        )
        for name, (value, context) in _build_signals().items()
    ]
    histograms = (
        trips.select(F.inline(F.array(*observations)))
        .dropna()
        .groupBy("signal", "context", "value")
        .count()
        .withColumn("context", F.explode(F.array("context", F.lit(None))))
    )
    deciles = F.percentile("value", [0.1, 0.5, 0.9], F.col("count"))
    spread = (deciles[2] - deciles[0]) / _NORMAL_INTERDECILE_RANGE
    return (
        histograms.groupBy("signal", "context")
        .agg(
            F.sum("count").alias("trips"),
            deciles[1].alias("centre"),
            F.greatest(spread, F.lit(_MIN_SPREAD)).alias("spread"),
        )
        .filter(F.col("context").isNull() | (F.col("trips") >= min_trips))
    )


def score_trips(
    trips: DataFrame, baselines: DataFrame, threshold: float = 8
) -> DataFrame:
    """Add a robust z-score per signal, plus `anomaly_score`, `main_signal` and `suspicious`."""
    global_baselines = {
        row.signal: row for row in baselines.filter(F.col("context").isNull()).collect()
    }
    scored, deviations = trips, {}
    for name, (value, context) in _build_signals().items():
        signal_baselines = baselines.filter(F.col("signal") == name).select(
            "context", "centre", "spread"
        )
        z_scores = [(value - F.col("centre")) / F.col("spread")]
        if name in global_baselines:
            z_scores.append(
                (value - global_baselines[name].centre) / global_baselines[name].spread
            )
        scored = (
            scored.join(
                broadcast_if_small(signal_baselines),
                context == F.col("context"),
                "left",
            )
            .withColumn(f"{name}_deviation", F.coalesce(*z_scores, F.lit(0.0)))
            .drop(*signal_baselines.columns)
        )
        deviations[name] = F.col(f"{name}_deviation")

    score = F.sqrt(
        reduce(operator.add, (value * value for value in deviations.values()))
    )
    magnitudes = [
        F.struct(F.abs(value).alias("size"), F.lit(name).alias("signal"))
        for name, value in deviations.items()
    ]
    return scored.withColumns(
        {
            "anomaly_score": score,
            "main_signal": F.greatest(*magnitudes)["signal"],
            "suspicious": score > threshold,
        }
    )


@job
def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Score every clean trip by how unusual its distance, duration, fare and tip are."""
    trips = read_clean_trips(spark, data_dir)
    baselines = store(
        fit_baselines(trips), get_or_create_lake(spark, lake).model("trip_norms")
    )
    scored = score_trips(trips, baselines)
    score_columns = [name for name in scored.columns if name not in trips.columns]
    return scored.select(
        "trip_id", *ROUTE, DISTANCE_MILES, DURATION_MINUTES, FARE, TIP, *score_columns
    )


def _build_signals() -> dict[str, tuple[Column, Column]]:
    """Map each signal name to its value expression and context hash."""
    # The half-mile offset accounts for boarding and avoids log(0) for zero-distance trips.
    log_miles = F.log(F.greatest(DISTANCE_MILES, F.lit(0.0)) + 0.5)
    log_minutes = F.log(DURATION_MINUTES)
    distance_bin = F.floor(log_miles * 4)
    duration_bin = F.floor(log_minutes * 2)
    route = [F.coalesce(column, F.lit(-1)) for column in ROUTE]
    signals = {
        "distance": (log_miles, route),
        "duration": (log_minutes - log_miles, [distance_bin, traffic_hour()]),
        "fare": (F.log(FARE) - log_miles, [distance_bin, duration_bin]),
        "tip": (F.asinh(tip_percentage() / 100), [F.col(PAYMENT)]),
    }
    return {
        name: (
            clamp(value, -_INFINITE_SIGNAL_CAP, _INFINITE_SIGNAL_CAP),
            F.xxhash64(*context),
        )
        for name, (value, context) in signals.items()
    }
