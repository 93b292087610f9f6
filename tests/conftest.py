from __future__ import annotations

import os
from pathlib import Path

import pytest

from rxmart import LiveMart, ParquetSource, PublishedMart, Store, build_session, refresh
from tests.awkward import generate_edge_case_tables
from tests.builders import TODAY, write_source

# Spark keeps the plans and metrics of past jobs in memory, and the tests run thousands of jobs.
MINIMAL_UI_RETENTION_CONF = {
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            **MINIMAL_UI_RETENTION_CONF,
            # Use a time zone with DST, which must never shift a document's wall-clock time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward_source(spark, awkward_dir):
    return ParquetSource(spark, awkward_dir)


@pytest.fixture(scope="session")
def awkward_live(awkward_source):
    return LiveMart(awkward_source, TODAY)


@pytest.fixture(scope="session")
def awkward_published(spark, awkward_source, tmp_path_factory):
    """Return the full mart after one refresh. Tests must treat it as read-only."""
    store = Store(spark, tmp_path_factory.mktemp("mart"))
    refresh(awkward_source, store, TODAY)
    return PublishedMart(store)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Return a factory that builds a source from lists of rows. Omitted tables are empty."""
    return lambda **tables: ParquetSource(
        spark, write_source(tmp_path_factory.mktemp("in"), **tables)
    )


@pytest.fixture
def mart_of(source_of):
    return lambda **tables: LiveMart(source_of(**tables), TODAY)
