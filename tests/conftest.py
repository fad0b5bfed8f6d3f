import os
import tempfile

import pytest

from roomledger.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's checkpoint folder."""
    from roomledger.session import warehouse_root
    return warehouse_root(spark, "test")
