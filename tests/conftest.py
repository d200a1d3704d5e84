import tempfile

import pytest

from sqlcheck import data_root

from emulsion.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "emulsion-tests", shuffle_partitions=8)
    checkpoint_root(session, fallback=tempfile.mkdtemp(prefix="emulsion-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("0.01")

