import os
from pathlib import Path

import pytest

from cutline.schemas import TABLES
from cutline.session import build_session
from cutline.sinks.destination import Destination
from cutline.sizing import HOT_KEY_ROWS_CONF
from tests import made_up

# Force the large-input code paths on small tables: no broadcast joins, and many hot keys.
LARGE_INPUT_CONF = {
    HOT_KEY_ROWS_CONF: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession with a non-UTC time zone to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "cutline tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={base_dir}",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Provide a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    for key, value in LARGE_INPUT_CONF.items():
        settings(key, value)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tables = made_up.make_edge_case_tables(seed=1)
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    (folder / "inbox").mkdir()
    return made_up.write_tables(folder, **dict.fromkeys(TABLES, []))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def to(spark, tmp_path):
    return Destination(spark, str(tmp_path / "published"))
