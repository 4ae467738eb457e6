"""Tests for scratch space, versioned tables and serving tables."""

from __future__ import annotations

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources.scratch import materialize, scratch_root, scratch_scope
from farelake.sources.serving import ServingTable
from farelake.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows


def make_key_value_df(spark, **values: int | None) -> DataFrame:
    literals = [F.lit(item) for pair in values.items() for item in pair]
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.create_map(*literals).cast("map<string,int>"))
    )


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock(
        **{"conf.get.return_value": checkpoint_dir, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_root_on_cluster_requires_shared_checkpoint_dir():
    assert scratch_root(make_mock_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(make_mock_session("yarn", None))


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_df = materialize(make_key_value_df(spark, a=1), "outer")
    with scratch_scope():
        (inner_file,) = materialize(outer_df, "inner").inputFiles()
        assert Path(inner_file.removeprefix("file:")).exists()
    assert not Path(inner_file.removeprefix("file:")).exists()
    assert_same_rows(outer_df, [("a", 1)])


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a [table]"))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version = table.commit(make_key_value_df(spark, a=1))
    snapshot_df = table.read()
    with pytest.raises(PySparkException, match="lost"):
        table.commit(
            snapshot_df.withColumn("value", F.raise_error(F.lit("lost")).cast("int"))
        )
    assert_same_rows(table.read(), [("a", 1)])

    table.commit(make_key_value_df(spark, b=2), keep=first_version.parts)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])


def test_upsert_replaces_by_key_and_replay_overwrites_batch(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path))
    table.create_from(make_key_value_df(spark, a=1, b=1), ["key"])
    table.create_from(make_key_value_df(spark, ignored=9), ["key"])
    assert_same_rows(
        table.upsert(make_key_value_df(spark, b=None, c=3), 0), [("b", None), ("c", 3)]
    )
    assert_same_rows(table.read(), [("a", 1), ("b", None), ("c", 3)])

    assert_same_rows(table.read_before(0), [("a", 1), ("b", 1)])
    table.upsert(make_key_value_df(spark, d=4), 0)
    assert_same_rows(table.read(), [("a", 1), ("b", 1), ("d", 4)])
    with pytest.raises(RuntimeError, match="do not belong together"):
        table.upsert(make_key_value_df(spark, e=5), 2)


def test_layers_are_compacted_and_old_files_expire(spark, tmp_path):
    ServingTable(spark, str(tmp_path)).create_from(
        make_key_value_df(spark, first=0), ["key"]
    )
    (previous_run_path,) = tmp_path.iterdir()
    table = ServingTable(spark, str(tmp_path), max_layers=3)
    for batch_id in (0, 1, 2, 3, 4, 5, 6, 6):
        table.upsert(
            make_key_value_df(spark, latest=batch_id, **{f"k{batch_id}": batch_id}),
            batch_id,
        )
    assert_same_rows(
        table.read(), [("first", 0), ("latest", 6), *((f"k{n}", n) for n in range(7))]
    )
    assert len(table.read().inputFiles()) == 2
    assert len(list(tmp_path.iterdir())) == 7
    assert previous_run_path.exists()


def test_unused_folders_from_previous_runs_are_listed_and_safe_to_delete(
    spark, tmp_path
):
    ServingTable(spark, str(tmp_path)).create_from(
        make_key_value_df(spark, first=0), ["key"]
    )
    for batch_id in range(6):
        table = ServingTable(spark, str(tmp_path), max_layers=2)
        table.upsert(make_key_value_df(spark, latest=batch_id), batch_id)
    for folder in table.unused_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert len(list(tmp_path.iterdir())) == 2
    assert_same_rows(table.read(), [("first", 0), ("latest", 5)])
    assert_same_rows(table.read_before(5), [("first", 0), ("latest", 4)])
