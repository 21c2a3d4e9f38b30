import os
import tempfile

import pytest

from stintlab.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="stintlab-test-")
    session = build_session(
        "local[8]",
        app="stintlab-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture()
def small_chunks(spark):
    """Run with tiny scan chunks so every chunk-border carry is exercised."""
    key = "spark.stintlab.scan.chunkRows"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "7")
    yield 7
    if old is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, old)
