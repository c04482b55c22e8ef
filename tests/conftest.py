import os
import tempfile

import pytest

from stockroom.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="stockroom-ckpt-")
    session = build_session(
        "local[4]", "stockroom-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ckpt,
         "spark.driver.memory": "4g"},
    )
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
