"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from nearwise.config import build_session
from tests.support import FORCE_SPLIT_LIMITS, limits

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Small jobs run faster with low parallelism and the optimising JIT compiler disabled.
            "spark.default.parallelism": "3",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["broadcast", "tiled"])
def strategy(request, spark):
    """Run a test with the default limits (broadcast), then with limits that force tiling."""
    with limits(spark, **(FORCE_SPLIT_LIMITS if request.param == "tiled" else {})):
        yield request.param
