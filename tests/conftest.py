import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.building import FakeTopics
from tests.odd_archive import write_edge_case_archive
from tickframe.session import LOCAL_MODE_SETTINGS, build_session
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Store
from tickframe.streaming.runner import StreamSettings

# Disable the JVM's optimizing JIT compiler: jobs on tiny test tables finish before it pays off.
_FAST_STARTUP_JVM_OPTIONS = (
    f"{LOCAL_MODE_SETTINGS['spark.driver.extraJavaOptions']} -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session in UTC+05:45, so that every test also checks for time zone independence."""
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", {**LOCAL_MODE_SETTINGS, **settings})
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_sets() -> Path:
    """Return the directory containing the sample archives."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def topics(tmp_path: Path) -> FakeTopics:
    return FakeTopics(tmp_path / "sent")


@pytest.fixture
def once(tmp_path: Path) -> StreamSettings:
    """Return settings for streams that process all available input and then stop."""
    return StreamSettings(str(tmp_path / "checkpoints"), trigger=None)
