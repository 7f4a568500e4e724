"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.rows import LandingFolder, make_history_rows, write_table
from tickpane.catalog import jobs
from tickpane.session import build_session, session_settings
from tickpane.sources.tables import TRADE_HISTORY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session in a time zone with daylight saving, which must not affect results."""
    settings = {
        # Allow one retry per task, as would be needed after losing an executor.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "3g",
        # Tests run many plans on few rows, so the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tickpane-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark):
    """Split small inputs across several tasks and Arrow batches to simulate larger data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def job_folder(tmp_path):
    """Temporary path for a job's tables and checkpoints."""
    return str(tmp_path / "job")


@pytest.fixture
def topic(spark, tmp_path):
    """Empty topic backed by a directory."""
    return LandingFolder(spark, tmp_path / "records")


@pytest.fixture
def run_job(spark, tmp_path):
    """Return a function that writes the given input tables and runs a job by name."""

    def run(job_name, rows_by_table):
        for table, rows in rows_by_table.items():
            write_table(table, rows, Path(table.path(str(tmp_path))))
        return jobs()[job_name](spark, str(tmp_path))

    return run


@pytest.fixture
def run_on_archive(run_job):
    """Return a function that runs a job on archived buys at ``T0``, with column overrides."""
    return lambda job_name, *rows: run_job(
        job_name, {TRADE_HISTORY: make_history_rows(rows)}
    )


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    """Directory of the smallest sample tables."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    """Directory of sample tables with enough trades to train and evaluate a model."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    """Edge-case rows, keyed by table."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    """Directory of the edge-case tables."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in odd_rows.items():
        write_table(table, rows, Path(table.path(str(data_dir))))
    return str(data_dir)
