import os
from pathlib import Path

import pytest

from tests.edge_tables import write_edge_tables
from tests.support import Dataset, Feed
from tidemark.operators.ordering import MAX_SLICE_ROWS_SETTING
from tidemark.session import build_session, temporary_settings
from tidemark.streaming.backfill import MIN_BATCHES_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tidemark tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """Provide the medium-sized generated dataset (sf0.01) with default settings."""
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def edge(spark, tmp_path_factory):
    """Provide small edge-case tables, with thresholds low enough to trigger skew handling."""
    folder = tmp_path_factory.mktemp("edge")
    write_edge_tables(folder)
    settings = {
        MAX_SLICE_ROWS_SETTING: "7",
        MIN_BATCHES_SETTING: "3",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    return Dataset(spark, folder, settings)


@pytest.fixture(params=["sample", "edge"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["whole keys", "sliced keys"])
def slicing(request, spark):
    """Run a test twice: without key slicing, and with keys split into slices of a few rows."""
    settings = {MAX_SLICE_ROWS_SETTING: "3"} if request.param == "sliced keys" else {}
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)
