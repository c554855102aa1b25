import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from airtally import Database
from airtally.session import build_session
from tests.worlds import make_edge_case_dataset, make_example_dataset

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "airtally tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_settings(spark) -> Callable:
    """A context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings: dict[str, str]) -> Iterator[None]:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(test_data) -> Path:
    """A dataset of a few hundred channels with typical data quality issues."""
    return test_data / "sf0.01"


@pytest.fixture(scope="session")
def large(test_data) -> Path:
    """A dataset with enough channels to evaluate models and estimates."""
    return test_data / "sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    return make_edge_case_dataset().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def example(tmp_path_factory) -> Path:
    return make_example_dataset().write(tmp_path_factory.mktemp("example"))


@pytest.fixture
def database() -> Database:
    """A new in-memory Derby database embedded in the Spark JVM."""
    return Database(
        f"jdbc:derby:memory:{uuid4().hex};create=true", stores_infinity=False
    )
