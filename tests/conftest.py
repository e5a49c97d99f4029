import os
import tempfile

import pytest

from cohortlens.session import get_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", app="cohortlens-tests", shuffle_partitions=8, driver_memory="6g")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()
