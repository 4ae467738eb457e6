"""Tests for data skew caused by a hot key, without relying on broadcast or AQE skew joins."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from farelake.operators import salting
from farelake.operators.salting import salted_join, skew_join
from tests.comparison import assert_same_rows, collect_rows
from tests.records import at, message, revision, trip, write_tables

ROWS, PARTITIONS = 1500, 16
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": str(PARTITIONS),
}
HOT_IDS = {"copies": [0] * (ROWS // 3), "many ids": range(0, -ROWS // 3, -1)}


def write_skewed_tables(data_dir, hot_ids) -> str:
    rng = random.Random(1)
    trips = [trip(trip_id) for trip_id in hot_ids] + [
        trip(1, fare=-10),
        trip(2, passengers=5),
    ]
    while len(trips) < ROWS:
        pickup = at("00:00") + dt.timedelta(seconds=rng.randrange(86_400))
        route = (1, rng.choice([2, 2, *range(3, 9)]))
        miles = 2 + rng.gauss(0, 0.002)
        trips.append(trip(len(trips), pickup=pickup, route=route, miles=miles))
    return write_tables(
        data_dir,
        trips=trips,
        trip_events=[
            message(offset, trip_id=row["trip_id"]) for offset, row in enumerate(trips)
        ],
        trip_revisions=[
            revision(n, "11:00", trip(n, fare=12)) for n in range(0, ROWS, 25)
        ],
    )


def is_broadcast(df: DataFrame) -> bool:
    """Check for a broadcast hint, used on bounded inputs: the zone lookup and hot-key matches."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "ResolvedHint"


def max_partition_rows(df: DataFrame, keys: list[str]) -> int:
    partition_counts = df.groupBy(F.pmod(F.hash(*keys), PARTITIONS)).count().collect()
    return max((count for _, count in partition_counts), default=0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_skew_joins_match_regular_join(spark, monkeypatch, how):
    left_df = spark.range(60).selectExpr(
        "if(id < 40, 0, nullif(id % 7, 1)) AS key", "id"
    )
    right_df = spark.range(9).selectExpr(
        "if(id < 5, 2, nullif(id % 2, 1)) AS key", "id AS partner"
    )
    expected = collect_rows(left_df.join(right_df, "key", how))
    monkeypatch.setattr(salting, "is_small", lambda df: False)
    monkeypatch.setattr(salting, "_MAX_HOT_PARTNERS", 1)
    assert_same_rows(salted_join(left_df, right_df, ["key"], ["id"], how), expected)
    assert_same_rows(
        skew_join(left_df, right_df, ["key"], how, either_side=how == "inner"), expected
    )
