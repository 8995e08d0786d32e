"""Fixtures shared by all tests. ``TEST_DATA_DIR`` must point to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from tests.support.odd_campaign import write_edge_case_campaign
from trajmill.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="folder in TEST_DATA_DIR on which the queries are checked",
    )
    parser.addoption(
        "--dirt-seed", default=1, type=int, help="seed of the made-up dirty campaign"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": tmp_path_factory.mktemp("checkpoints").as_uri(),
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: its overhead outweighs the benefit for hundreds of tiny query plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "3",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")


@pytest.fixture(scope="session")
def odd_dir(request, tmp_path_factory) -> Path:
    return write_edge_case_campaign(
        tmp_path_factory.mktemp("odd_campaign"), request.config.getoption("--dirt-seed")
    )
