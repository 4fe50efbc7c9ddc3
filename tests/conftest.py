import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail.session import open_session
from tests.support.odd_shop import make_edge_case_tables
from tests.support.shop import write_shop


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """SparkSession in a time zone with a DST transition on 10 March 2024, which must not affect any result."""
    session = open_session(
        "shoptrail tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_shop() -> str:
    """Sample dataset with about 6,000 actions over four weeks."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    """Sample dataset with about 60,000 actions over four weeks, large enough for model training."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generated dataset with nulls, malformed values, ties, duplicates and skew (one session has a third of the rows)."""
    return write_shop(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset that is empty except for a single task."""
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Factory that writes the given rows as source tables and returns their directory."""
    return lambda **tables: write_shop(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Temporary directory for a job's output tables."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
