import os
import tempfile

import pytest

from tabrisk.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="tabrisk-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabrisk-test-ckpt-"))
    session.conf.set("tabrisk.output.dir", tempfile.mkdtemp(prefix="tabrisk-test-out-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
