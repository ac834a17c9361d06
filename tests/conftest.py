import os
import tempfile

import pytest

from clickseg.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clickseg-tests-")
    session = build_session(
        "clickseg-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": f"{scratch}/checkpoints",
              "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="clickseg-case-")
