import os
from pathlib import Path

import pytest

from deskspark.session import build_session
from deskspark.settings import DataSettings, Settings
from deskspark.sources.lake import Lake

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "200",
            # Use a non-UTC zone to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_lake(spark, tmp_path):
    """Return a factory for lakes that share one root directory, to simulate consecutive runs."""

    def create_lake(correlation_id=None, **layout) -> Lake:
        return Lake(
            spark,
            Settings(data=DataSettings(root=str(tmp_path), **layout)),
            correlation_id,
        )

    return create_lake


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(set_conf):
    """Keep small inputs spread over many partitions and Arrow batches, to simulate large inputs."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
