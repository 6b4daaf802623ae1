"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample exports."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tableferry.operators import skew
from tableferry.session import build_session
from tableferry.storage.folders import Folder
from tableferry.workflows.target import Target
from tests.support import write_dirty_copy

# Every example runs Spark jobs, so use few examples and batch many cases into each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks once. Results must not depend on its time zone."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session", params=["as exported", "untidy"])
def data_dir(request, samples, tmp_path_factory) -> str:
    """Return the path to the sample exports, or to a copy with extra nulls and duplicates."""
    if request.param == "as exported":
        return str(samples / "sf0.01")
    return write_dirty_copy(samples / "sf0.01", tmp_path_factory.mktemp("untidy"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def target(folder) -> Target:
    return Target(folder / "target")


@pytest.fixture
def small_keys_are_hot(monkeypatch) -> None:
    """Lower the hot-key threshold so that small inputs exercise skew handling."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
