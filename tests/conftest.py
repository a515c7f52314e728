import os
import tempfile

import pytest

from telarana.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; must be given."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app="telarana-tests")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="telarana-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_dir(), "odd")
