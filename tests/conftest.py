import os

import pytest

from levelcast import build_session
from tests.awkward_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark():
    overrides = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("levelcast-tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def spark_setting(spark):
    """Yield a setter for Spark session config and restore the original values after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
