import os

import pytest

from blockflow.runtime import build_session, get_shared_dir
from tests.building import write_inputs
from tests.unruly import FuzzDataGenerator


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to catch expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    get_shared_dir(session)
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def unruly_data(tmp_path_factory):
    return FuzzDataGenerator(1).write(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(params=["medium_data", "unruly_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def inputs(tmp_path_factory):
    """Provide a function that writes input tables to a new directory and returns its path."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Provide a function that sets Spark config values for the duration of one test."""
    overridden_keys = set()

    def set_conf(key, value):
        overridden_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_slices(settings):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones do."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
