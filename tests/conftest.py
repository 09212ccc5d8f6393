"""Shared fixtures for the Spark session, test tables and CLI."""

import json
import os
from pathlib import Path

import pytest

from tartan.cli import main
from tartan.session import create_session
from tests import awkward_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        # Disable AQE coalescing so small results span multiple partitions, as large ones would.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case tables with ties, duplicates and malformed rows, and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command, asserts success and parses its JSON output."""

    def run_command(*args) -> dict:
        assert main([str(arg) for arg in args]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command
