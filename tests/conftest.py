"""Shared fixtures for the Spark session and the test data directories."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from fundloom.catalog import JOBS
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a non-UTC session time zone on purpose: results must not depend on it.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of generated tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small synthetic tables with many nulls, duplicates, ties and unusual strings."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the realistic sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(tmp_path):
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "store")


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a job on the given rows. Omitted tables are empty."""

    def run_job(job_name, **tables):
        return JOBS[job_name](
            spark, write_tables(tmp_path_factory.mktemp("few"), **tables)
        )

    return run_job
