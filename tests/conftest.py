import os
import tempfile

import pytest

from tallyrank.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallyrank-test-")
    session = build_session("local[4]", "tallyrank-tests", 4,
                            {"spark.checkpoint.dir": f"{scratch}/checkpoints",
                             "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                             "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def sf0001():
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    folder = f"{DATA_ROOT}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no folder of odd rows beside the scale folders")
    return folder
