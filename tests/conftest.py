"""Shared fixtures for Spark sessions, lakes and source directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from starwright.session import build_session
from starwright.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.support import create_no_broadcast_session, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast disabled, so tiny inputs get large-table query plans."""
    return create_no_broadcast_session(spark, partitions=8)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, spark):
    return spark if request.param == "broadcast" else create_no_broadcast_session(spark)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_sources() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_sources() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_sources(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})
