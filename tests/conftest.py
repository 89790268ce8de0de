import os
import tempfile

import pytest

from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.driver.memory": "8g", "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tillroll-test-warehouse-")}
    session = build_session("local[4]", app_name="tillroll-tests", shuffle_partitions=4, conf=conf)
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillroll-test-")
