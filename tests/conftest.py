import os
import tempfile

import pytest

from holdnet.session import local_session

@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
