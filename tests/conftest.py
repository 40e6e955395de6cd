import os
import tempfile

import pytest

from furlong.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; must be set by the caller."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[8]", app="furlong-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{work}/checkpoints",
               "spark.sql.warehouse.dir": f"{work}/warehouse",
               "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_dir(), "odd")
