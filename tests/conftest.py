import os

import pytest

from utxolake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark = build_session(
        master="local[*]",
        app_name="utxolake-tests",
        shuffle_partitions=8,
        checkpoint_dir=str(tmp_path_factory.mktemp("shared")),
        extra={"spark.driver.memory": "8g"},
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
