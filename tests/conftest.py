"""Shared pytest fixtures for the Spark session and exam datasets."""

import os
from pathlib import Path

import pytest

from meritflow import settings
from meritflow.session import build_session
from tests.exams import edge_case_tables, golden_tables, write_exam

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            # This zone has a DST gap on 9 March 2025, within the test data's mark entry period.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs: partitioning, salting and no broadcasts."""
    overrides = {
        settings.SMALL_TABLE_ROWS.key: 20,
        settings.SINGLE_FILE_ROWS.key: 100,
        settings.BROADCAST_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["tasks", "moves"])
def either_route(spark, request):
    """Run with both sheet publishing modes: from tasks, and the fallback for Hadoop-only stores."""
    spark.conf.set(settings.TASKS_PUBLISH.key, int(request.param == "tasks"))
    yield request.param
    spark.conf.unset(settings.TASKS_PUBLISH.key)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def sample_exam() -> str:
    """Return the path to a realistic exam dataset with 7,000 candidates."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def golden_exam(tmp_path_factory) -> str:
    return write_exam(tmp_path_factory.mktemp("golden"), **golden_tables())


@pytest.fixture(scope="session")
def awkward_exam(tmp_path_factory) -> str:
    return write_exam(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_exam(tmp_path_factory) -> str:
    return write_exam(tmp_path_factory.mktemp("empty"))
