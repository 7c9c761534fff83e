import os
import tempfile

import pytest

from marketframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="marketframe-tests", master="local[4]", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketframe-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="marketframe-test-")
