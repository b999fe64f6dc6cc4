"""Fixtures shared by all tests."""

import pytest

from tests.network import generate_edge_case_network, write_tables
from tests.support import LARGE_INPUT_CONF
from threadmill.session import build_session, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
    }
    session = build_session(overrides=spark_conf)
    yield session
    session.stop()


@pytest.fixture
def large(spark):
    """Spark session configured to treat every table as too large to broadcast."""
    with overridden(spark, LARGE_INPUT_CONF):
        yield spark


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run the test with both the default session and the ``large`` session."""
    return request.getfixturevalue("large") if request.param == "large" else spark


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_network()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
