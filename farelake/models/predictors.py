"""Feature vectors for linear models. Encoding is stateless, so it works for any trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import is_weekend
from farelake.schemas import PICKUP_AT

_NUM_HASH_BUCKETS = 512

# Ridge penalty strength as a pseudo-count of trips. It shrinks the coefficients of rare zones
# towards zero and has little effect on common ones.
_PRIOR_TRIPS = 10


def traffic_hour() -> Column:
    """Return the pickup hour, encoded as 0-23 on weekdays and 24-47 at weekends."""
    return F.hour(PICKUP_AT) + F.when(is_weekend(PICKUP_AT), 24).otherwise(0)


def with_feature_vector(
    trips: DataFrame,
    numeric_features: Sequence[Column],
    categorical_features: Sequence[Column],
) -> DataFrame:
    """Add a `features` vector of finite `numeric_features`, then hashed `categorical_features`.

    Feature hashing needs no vocabulary, so null or unseen categories need no special handling.
    """
    numeric_cols = {
        f"_number_{i}": value.cast("double") for i, value in enumerate(numeric_features)
    }
    categorical_cols = {
        f"_category_{i}": F.concat_ws("", value)
        for i, value in enumerate(categorical_features)
    }
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="_hashed",
        numFeatures=_NUM_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "_hashed"], outputCol="features"
    )
    encoded = assembler.transform(
        hasher.transform(trips.withColumns({**numeric_cols, **categorical_cols}))
    )
    return encoded.drop(*numeric_cols, *categorical_cols, "_hashed")


def get_ridge_params(n_trips: int) -> dict[str, object]:
    """Return estimator params for rows weighted by `count`, scaling the penalty by 1 / `n_trips`."""
    return {
        "weightCol": "count",
        "regParam": _PRIOR_TRIPS / n_trips,
        "standardization": False,
    }
