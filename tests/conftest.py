import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from flatgauge.session import ROWS_PER_TASK_KEY, build_session, scoped_settings
from tests import builders


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # A time zone far from UTC exposes date logic that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the sample tables plus edge-case rows and hot keys, shuffled across several files."""
    return builders.write_edge_case_tables(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_tables(sample_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the rows-per-task limit so that operators take their large-data code path on small inputs."""
    with scoped_settings(spark, {ROWS_PER_TASK_KEY: "40"}):
        yield
