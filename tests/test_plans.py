"""Tests for query plan properties that determine whether a job scales."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from farelake.estimates.samples import stratified_trip_sample
from farelake.operators import sizing
from farelake.operators.messages import accepted
from farelake.operators.sizing import broadcast_if_small
from farelake.operators.summaries import hourly_summary
from farelake.quality.repeats import get_latest_records
from farelake.session import overridden
from farelake.sources.dataset import derive_silver, read_table


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_silver_plan_has_no_shuffles_or_python_udfs(spark, sample_dir):
    plan_nodes = operators(derive_silver(spark, sample_dir))
    assert plan_nodes.count("BroadcastHashJoin") == 2
    assert not [node for node in plan_nodes if node == "Exchange" or "Python" in node]


def test_summary_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_query_plan(hourly_summary(derive_silver(spark, sample_dir)))
    assert "GreaterThan(fare_amount,0.0)" in plan
    assert "LessThanOrEqual(passenger_count,6.0)" in plan
    assert "tip_amount" not in plan and "Borough" not in plan


def test_join_side_is_broadcast_only_below_size_limit(spark, sample_dir):
    trips_df, revisions_df = (
        read_table(spark, sample_dir, name) for name in ("trips", "trip_revisions")
    )
    assert "BroadcastHashJoin" in operators(
        trips_df.join(broadcast_if_small(revisions_df), "trip_id")
    )
    assert "SortMergeJoin" in operators(
        trips_df.join(broadcast_if_small(revisions_df, 1000), "trip_id")
    )


def test_filters_on_decoded_fields_do_not_reparse_payload(spark, sample_dir):
    messages_df = accepted(read_table(spark, sample_dir, "trip_events"), ["trip_id"])
    plan = get_query_plan(
        messages_df.filter("trip_id > 0 AND fare < 50 AND vendor <> '1'")
    )
    assert plan.count("StructField(fare_amount,VariantType") == 1


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    plan_nodes = operators(get_latest_records(read_table(spark, sample_dir, "trips")))
    assert plan_nodes.count("Exchange") == 1
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")


def test_stratified_sample_applies_group_limit_before_shuffle(spark, sample_dir):
    plan_nodes = operators(stratified_trip_sample(spark, sample_dir))
    assert plan_nodes[plan_nodes.index("WindowGroupLimit") + 1] == "Exchange"


def test_join_side_is_not_broadcast_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_ROWS", 200_000)
    assert sizing.is_small(spark.range(200_000)) and not sizing.is_small(
        spark.range(200_001)
    )
