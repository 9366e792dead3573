import os
import tempfile

import pytest

from railboard.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, app_name="railboard-tests", spark__driver__memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="railboard-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="railboard-test-")
