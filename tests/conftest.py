"""Shared fixtures for the Spark session, test tables and directories."""

import os
import uuid
from pathlib import Path

import pytest

from tests import odd_tables
from tideload.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST time zone to expose accidental conversions of naive timestamps to instants."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["given", "odd", "empty"])
def data_dir(request, small_dir, tmp_path_factory):
    """Return a directory of service tables containing the sample data, edge-case rows, or no rows."""
    if request.param == "given":
        return small_dir
    rows = (
        odd_tables.ROWS
        if request.param == "odd"
        else dict.fromkeys(odd_tables.ROWS, [])
    )
    return odd_tables.write(
        rows, like=small_dir, folder=tmp_path_factory.mktemp(request.param)
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def derby():
    """Return the JDBC URL of an empty in-memory Derby database. It runs in the test JVM and opens no port."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")
