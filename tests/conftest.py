import os
from pathlib import Path

import pytest

from pagetide.session import build_session
from pagetide.sources.warehouse import Warehouse
from tests.support import connect_duckdb, write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of sample tables with extra nulls and duplicates, shuffled and split across files."""
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(data_root / "sf0.01", dirty_dir)
    return str(dirty_dir)


@pytest.fixture(scope="session")
def duck(rough_dir):
    with connect_duckdb(rough_dir) as connection:
        yield connection


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)
