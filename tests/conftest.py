"""Shared fixtures for the Spark session and sample archives."""

import inspect
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from freshet.cli import JOBS
from freshet.plans.landing import archive_raw_bundles
from freshet.session import build_session
from tests.builders import write_archive
from tests.junk import write_dirty_archive
from tests.stated import ReferenceResults

JobResults = Callable[[str], pa.Table]

_MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def archive() -> str:
    """Return the path of the sample archive with enough dam history for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def stated(archive: str) -> ReferenceResults:
    return ReferenceResults(archive)


@pytest.fixture(scope="session")
def outputs(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return the output root for jobs run through ``result``, with one subfolder per job name."""
    return tmp_path_factory.mktemp("outputs")


def _get_selected_jobs(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``job`` parameter of each selected test that uses the requesting fixture."""
    return [
        item.callspec.params["job"]
        for item in request.session.items
        if {request.fixturename, "job"} <= set(item.fixturenames)
    ]


@pytest.fixture(scope="session")
def junk_archive(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_archive(tmp_path_factory.mktemp("junk"))


@pytest.fixture(scope="session")
def bundle_archive(spark: SparkSession, archive: str, outputs: Path) -> str:
    """Build an archive from the sample archive's raw bundles and return its path."""
    archive_raw_bundles(spark, archive, str(outputs / "delivered"))
    return str(outputs / "delivered/archive")
