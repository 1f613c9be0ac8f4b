"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from lakemart.session import build_session
from lakemart.settings import HOT_KEY_ROWS, ROWS_PER_BLOCK
from lakemart.sources.lake import Lake
from lakemart.sources.scratch import Scratch
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "lakemart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a zone with DST to expose unintended dependencies on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the test data root, which has one directory of source tables per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the path to the medium-sized dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root, data_dir) -> str:
    """Return the path to the dataset with extra nulls and duplicates, or ``data_dir`` if absent."""
    return str(data_root / "odd") if (data_root / "odd").exists() else data_dir


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def as_if_large(spark):
    """Force large-table plans: disable broadcasts, split hot keys and store tables in blocks."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS.name: "2",
        ROWS_PER_BLOCK.name: "1",
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test with both small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
