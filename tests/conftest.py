"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from ledgerlace.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )
