import os
import tempfile

import pytest

from faultline.session import build_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1; there is no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="faultline-test-")
    session = build_session("local[4]", app_name="faultline-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.faultline.output.dir": ckpt + "/out"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="faultline-case-")
