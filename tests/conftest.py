"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from bolsamart.operators.slices import SLICE_ROWS_SETTING
from bolsamart.session import build_session
from bolsamart.warehouse.layout import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries failed tasks once."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small input tables with nulls, duplicates, ties and malformed text."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so a few hundred rows exercise the large-scale code paths."""
    with settings(spark, {SLICE_ROWS_SETTING: "40"}):
        yield
