import os
from pathlib import Path

import pytest

from briefsmith.runtime.session import get_session
from tests import awkward

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark():
    """Yield a local Spark session that retries failed tasks, as a cluster would."""
    session = get_session("local[*, 2]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, data_root, tmp_path_factory) -> str:
    return awkward.write(
        tmp_path_factory.mktemp("awkward"), awkward.tables(), data_root / "sf0.01"
    )


@pytest.fixture(scope="session")
def empty_dir(spark, data_root, tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("empty"), {}, data_root / "sf0.01")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def override_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)
