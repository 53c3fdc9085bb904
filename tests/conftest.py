import os
import tempfile

import pytest

from cardlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cardlake-tests-")
    session = build_session(
        "local[*]", "cardlake-tests",
        **{"spark.sql.shuffle.partitions": "8",
           "spark.sql.warehouse.dir": scratch + "/warehouse",
           "spark.checkpoint.dir": scratch + "/work"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    from cardlake.session import run_dir
    return run_dir(spark, "test")
