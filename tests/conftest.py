"""Shared fixtures for the Spark session and the sample tables."""

import os
from pathlib import Path

import pytest

from folioflow.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*,2]",  # Retry a failed task once to mimic cluster behavior
        {
            "spark.driver.memory": "6g",
            # Tests run a lot of code on few rows, so the JVM's optimizing JIT only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(work_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])
