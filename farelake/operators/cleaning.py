"""Data quality rules that separate valid trips from meter faults."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import trips as trip
from farelake.functions.reuse import built_once
from farelake.schemas import FARE, DURATION_MINUTES, PASSENGERS, SPEED


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for a valid trip: exclusive for duration and speed, inclusive for passengers."""

    max_minutes: float = 1440
    min_passengers: float = 1
    max_passengers: float = 6
    max_speed_mph: float = 100

    def checks(self) -> dict[str, Column]:
        """Return predicates by rule name, built on raw columns to allow Parquet pushdown."""
        minutes = trip.duration_minutes()
        return {
            "duration": (minutes > 0) & (minutes < self.max_minutes),
            "fare": (F.col(FARE) > 0) & ~F.isnan(FARE),
            "passengers": F.col(PASSENGERS).between(
                self.min_passengers, self.max_passengers
            ),
            "speed": trip.speed_mph() < self.max_speed_mph,
        }

    def failures(self) -> dict[str, Column]:
        """Return a non-null failure flag per rule. A null operand counts as a failure."""
        return {name: ~check.eqNullSafe(True) for name, check in self.checks().items()}

    @built_once
    def passed(self) -> Column:
        """Return a predicate that is true if a trip passes every rule, otherwise false or null."""
        return reduce(operator.and_, self.checks().values())


DEFAULT_RULES = CleaningRules()


def filter_valid_trips(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid trips with duration and speed. Duplicates and out-of-range dates are kept."""
    return trips.filter(rules.passed()).withColumns(
        {DURATION_MINUTES: trip.duration_minutes(), SPEED: trip.speed_mph()}
    )


def with_rejection_reasons(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add `reasons`: the comma-separated names of failed rules, or an empty string if none."""
    failed_rules = [F.when(failed, name) for name, failed in rules.failures().items()]
    return trips.withColumn("reasons", F.concat_ws(",", *failed_rules))
