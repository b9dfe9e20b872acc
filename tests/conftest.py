import os
from pathlib import Path

import pytest

from dustvane.operators.slicing import MIN_ROWS_SETTING
from dustvane.session import build_session, scoped_settings

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths on small inputs: hot-key slicing and shuffle joins."""
    settings = {MIN_ROWS_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with scoped_settings(spark, settings):
        yield


@pytest.fixture
def far_from_utc(spark):
    """Use a session time zone with a half-hour UTC offset and daylight saving time."""
    with scoped_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield
