import os
import tempfile

import pytest

from roadrisk.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="roadrisk-test-checkpoints-")
    session = build_session("local[4]", app="roadrisk-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g", "spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
