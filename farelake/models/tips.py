"""Generous-tip classifier. Uses card payments only, because cash tips are not recorded."""

from __future__ import annotations

import datetime as dt
import logging
import sys

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions import clock
from farelake.functions.numbers import round_to_step
from farelake.functions.trips import CARD_PAYMENT, rounded_tip_percentage
from farelake.models.predictors import get_ridge_params, with_feature_vector
from farelake.plans.lake import Lake, get_or_create_lake
from farelake.schemas import FARE, PASSENGERS, PAYMENT, PICKUP_AT, PICKUP_ID, VENDOR
from farelake.sources.dataset import read_clean_trips
from farelake.sources.scratch import materialize_with_metrics, store

logger = logging.getLogger(__name__)

GENEROUS_PERCENTAGE = 20

# The fare feature is log((fare + 1) / typical fare), binned in 10% steps.
_TYPICAL_FARE = 15
_FARE_STEP = 0.1


def label_tips(trips: DataFrame) -> DataFrame:
    """Return card-paid trips with a known tip, adding the `generous` label."""
    return (
        trips.filter(F.col(PAYMENT) == CARD_PAYMENT)
        .withColumn("generous", rounded_tip_percentage() >= GENEROUS_PERCENTAGE)
        .dropna(subset="generous")
    )


def fit_tip_model(labelled: DataFrame, path: str) -> LogisticRegressionModel | None:
    """Fit a logistic regression and save it. Return None if there are no trips.

    Trips are pre-aggregated by features and label, so the solver iterates over weighted rows,
    whose count plateaus as the number of trips grows.
    """
    aggregated = labelled.groupBy(
        _build_features(), F.col("generous").cast("double").alias("label")
    ).count()
    training_data, metrics = materialize_with_metrics(
        aggregated, "tip-cells", trips=F.sum("count")
    )
    if not metrics["rows"]:
        logger.warning("no trips to learn tipping from")
        return None
    estimator = LogisticRegression(
        family="binomial", tol=1e-4, **get_ridge_params(metrics["trips"])
    )
    estimator.fit(_encode_features(training_data)).write().overwrite().save(path)
    # Reload to drop the training summary, whose SparkSession reference breaks task serialization.
    return LogisticRegressionModel.load(path)


def predict_tips(trips: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add the `probability` of a generous tip, defaulting to 0.5 if there is no model."""
    if model is None:
        return trips.withColumn("probability", F.lit(0.5))
    predictions = model.transform(
        _encode_features(trips.select("*", _build_features()))
    )
    return predictions.select(
        *trips.columns, vector_to_array("probability")[1].alias("probability")
    )


def area_under_roc(scored: DataFrame) -> float:
    """Return the ROC AUC of `probability` against the `generous` label."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return evaluator.evaluate(
        scored.withColumn("label", F.col("generous").cast("double"))
    )


@job
def generous_tip_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = dt.date(2023, 3, 1),
    lake: Lake | None = None,
) -> DataFrame:
    """Train a 20%+ tip classifier on trips before a cutoff, save it and score the later trips."""
    trips = label_tips(read_clean_trips(spark, data_dir))
    lake = get_or_create_lake(spark, lake)
    is_train = F.col(PICKUP_AT) < clock.timestamp_literal(cutoff)
    model = fit_tip_model(trips.filter(is_train), lake.model("generous_tip"))
    scored = predict_tips(trips.filter(~is_train), model).select(
        "trip_id", "generous", "probability"
    )
    scored = store(scored, lake.aggregate("tip_predictions"))
    logger.info(
        "tip model on trips since %s: area under ROC %.3f",
        cutoff,
        area_under_roc(scored),
    )
    return scored


def _build_features() -> Column:
    """Build the feature struct. Never include the tip or total amount: both leak the label."""
    finite_fare = F.least(FARE, F.lit(sys.float_info.max))
    log_fare = F.log((finite_fare + 1) / _TYPICAL_FARE)
    return F.struct(
        round_to_step(log_fare, _FARE_STEP).alias("log_fare"),
        F.rint(PASSENGERS).alias("party"),
        F.hour(PICKUP_AT).alias("hour"),
        VENDOR,
        PICKUP_ID,
    ).alias("traits")


def _encode_features(df: DataFrame) -> DataFrame:
    features = F.col("traits")
    numeric_features = [
        features["log_fare"],
        features["log_fare"] ** 2,
        features["party"],
    ]
    return with_feature_vector(
        df, numeric_features, [features["hour"], features[VENDOR], features[PICKUP_ID]]
    )
