"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from farelake.plans.lake import Lake
from farelake.session import local_session
from farelake.sources.scratch import scratch_scope
from farelake.streaming.runner import StreamWorkspace
from tests.awkward import write_edge_case_tables
from tests.records import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A Spark session in a DST-observing time zone; results must not depend on the time zone."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler, whose overhead outweighs its benefit on small data.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(min(os.cpu_count(), 8), settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def tidy_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The sample dataset, covering three months and about 250 zones."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small dataset with many ties, duplicates, nulls and boundary cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), zones=[])


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path / "the lake"))


@pytest.fixture
def home(tmp_path) -> StreamWorkspace:
    return StreamWorkspace(str(tmp_path / "the home"))
