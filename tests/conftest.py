"""Shared Spark session and dataset fixtures."""

import os

import pytest

from hazelake.session import build_session
from tests.comparison import open_dataset

SPARK_CONFIG = {
    "spark.master": "local[*]",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    # The tests run many tiny jobs, which gain nothing from the optimizing JIT or checksum files.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--dataset", default="sf0.001", help="folder in TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("hazelake tests", SPARK_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(request, datasets):
    """Return the dataset path set by indirect parametrization, defaulting to `--dataset`."""
    name = getattr(request, "param", request.config.getoption("dataset", "sf0.001"))
    return f"{datasets}/{name}"


@pytest.fixture(scope="session")
def database(data_dir):
    with open_dataset(data_dir) as connection:
        yield connection


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(setting):
    """Disable AQE partition coalescing and auto broadcast joins to keep small inputs distributed."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
