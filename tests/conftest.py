import os
import tempfile

import pytest

from evotrace.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="evotrace-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=4, app_name="evotrace-tests",
                            checkpoint_dir=ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
