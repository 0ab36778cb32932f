import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from eventrisk.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("eventrisk-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventrisk-ckpt-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
