"""Tests for the CLI, run in-process with the shared test Spark session."""

from __future__ import annotations

import logging
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from farelake.catalog import get_all_jobs
from farelake.cli import main
from tests.comparison import assert_same_rows
from tests.records import message, revision, trip, write_tables


@pytest.fixture
def run(spark, tmp_path, caplog):
    """Return a CLI runner that replaces `@` with the path of a folder containing test inputs."""
    write_tables(
        tmp_path,
        trips=[
            trip(1, fare=10),
            trip(2, fare=2.5, delivered="2023-02-01"),
            trip(3, fare=0),
        ],
        trip_events=[message(0, trip_id=1, PULocationID=1, DOLocationID=2)],
        trip_revisions=[revision(1, "11:00", trip(1, fare=14))],
    )
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone\n1,Alpha,A\n2,Beta,B\n"
    )
    caplog.set_level(logging.INFO, "farelake")
    return lambda line: main([arg.replace("@", str(tmp_path)) for arg in line.split()])


def test_all_jobs_are_listed_and_documented_in_readme(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


def test_end_to_end_from_source_files_to_serving_totals(run, spark, tmp_path, capsys):
    layer_args = "--bronze @/b --silver @/s --gold @/g"
    source_args = "--trips @/trips.parquet --zones @/zones.csv"
    assert (
        run(f"end-to-end {source_args} {layer_args} --topic @/topic --home @/totals")
        == 0
    )
    assert run(f"gold borough_summary {layer_args}") == 0
    assert (
        "Alpha,Beta,2,6.25"
        in (tmp_path / "g/aggregates/gold_borough_summary.csv").read_text()
    )

    assert run(f"publish-sample {layer_args} --topic @/topic --size 3") == 1
    assert run(f"publish-sample {layer_args} --topic @/topic --size 2") == 0
    assert run("count-fares --topic @/topic --home @/totals") == 0
    assert run("show --home @/totals") == 0
    assert (
        "|realtime_fare:vendor:1|25|25.0|inserted|"
        in capsys.readouterr().out.replace(" ", "")
    )

    assert run(f"publish-arrivals {layer_args} --topic @/live --home @/feed") == 0
    assert run("consume archive --topic @/live --home @/archive") == 0
    assert spark.read.parquet(str(tmp_path / "archive/table")).count() == 2


def test_streaming_commands_with_two_inputs(run, spark, tmp_path, capsys):
    topic_args = "--topic @/trip_events.parquet"
    assert run(f"borough-flows {topic_args} --zones @/zones.csv --home @/flows") == 0
    assert (
        run(
            f"adjustments {topic_args} --revisions @/trip_revisions.parquet --home @/changes"
        )
        == 0
    )
    assert (
        run("follow-trips --trips @/trips.parquet --zones @/zones.csv --home @/live")
        == 0
    )
    assert run("show --home @/flows") == run("show --home @/live/gold") == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|Alpha|Beta|1|10.0|" in output and "|2|6.25|10.0|" in output
    assert spark.read.parquet(str(tmp_path / "changes/table")).first().adjustment == 4

    assert (
        run("publish-arrivals --folder @/live/silver/table --topic @/out --home @/feed")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_backfill_loads_one_month_or_all_missing_months(run, spark, tmp_path):
    table_path = str(tmp_path / "silver/processed/trips_by_month")
    assert run("backfill --data @ --lake @ --month 2023-02") == 0
    assert_same_rows(spark.read.parquet(table_path).select("trip_id"), [(2,)])
    assert run("backfill --data @ --lake @") == 0
    assert_same_rows(spark.read.parquet(table_path).select("trip_id"), [(1,), (2,)])


def test_named_job_accepts_date_parameters_and_writes_output(run, spark, tmp_path):
    assert (
        run(
            "run batch_speed_serving_view --data @ --set cutoff=2023-01-11 --out @/view"
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "view")), [("1", 12.5, 0, 12.5)])


def test_strict_parsing_fails_on_invalid_timestamp(run, awkward_dir):
    assert run(f"run parse_text_times --data {awkward_dir} --out @/lenient") == 0
    with pytest.raises(PySparkException, match="not a valid time"):
        run(f"run parse_text_times --data {awkward_dir} --out @/strict --strict")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "run trip_features --data @ --set cutoff=2023-01-01",
            "trip_features takes no cutoff",
        ),
        ("gold hourly_summary --gold @", "give either --lake or all of"),
        ("gold hourly_summary --lake @", "no complete silver table"),
        ("show --home @/nothing", "no table has been written"),
    ],
)
def test_user_errors_are_reported_without_traceback(run, caplog, line, complaint):
    assert run(line) == 1
    assert complaint in caplog.text
