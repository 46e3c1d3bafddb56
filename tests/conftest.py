import os
from pathlib import Path

import pytest

from landfall.runtime.session import create_session
from landfall.warehouse.store import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.sources import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session east of UTC, where any dependence on the session time zone would shift dates back a day."""
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def source_dir(request):
    """Parametrize over typical and edge-case source data."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def any_source_dir(request):
    """Parametrize over typical, edge-case and empty source data."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
