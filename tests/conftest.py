"""Shared fixtures for Spark sessions and data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quoteloom.session import SHARED_DIR_SETTING, local_session
from quoteloom.sinks.state import COMPACTION_INTERVAL_SETTING, RETENTION_SETTING
from tests.awkward_data import write_edge_case_tables, write_tables
from tests.sessions import STRESS_SETTINGS, create_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        SHARED_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def strained(spark: SparkSession) -> SparkSession:
    """Return a session configured to use the large-data code paths even on small inputs."""
    return create_session(spark, STRESS_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def eager_upkeep(spark: SparkSession) -> Iterator[None]:
    """Force state tables to compact their changes and expire superseded versions on every commit."""
    for setting in (COMPACTION_INTERVAL_SETTING, RETENTION_SETTING):
        spark.conf.set(setting, "-1")
    yield
    for setting in (COMPACTION_INTERVAL_SETTING, RETENTION_SETTING):
        spark.conf.unset(setting)
