"""Shared fixtures: one local Spark session, the landing folders of the
sample tables, and a small hand-checkable landing folder."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from epiflow.session import build_session
from tests.golden import write_golden_landing


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sample landing folders sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "epiflow-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4",
              "spark.default.parallelism": "4",
              "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def golden_root(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("golden")
    write_golden_landing(spark, str(root))
    return str(root)
