import os
import tempfile

import pytest

from orderlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="orderlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="orderlens-test-")
