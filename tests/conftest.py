from __future__ import annotations

import os
from pathlib import Path

import pytest

from reloadable import Namespace, Table, scratch_namespace
from reloadable.session import create_local_session
from tests.odd_data import write_edge_case_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_local_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_datasets(data_dir, seed=7)
    return str(data_dir)


@pytest.fixture
def namespace(spark) -> Namespace:
    return scratch_namespace(spark)


@pytest.fixture
def table(namespace) -> Table:
    return namespace.table("orders")
