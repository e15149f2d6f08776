import os
import sys

sys.path.insert(0, os.path.dirname(__file__))

import os

import pytest

from tagpulse.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("tagpulse-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "4"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("work")))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def tables(tmp_path, spark):
    """Write small hand-built tables to a folder and return its path."""
    def write(**frames):
        for name, df in frames.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write
