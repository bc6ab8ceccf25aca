import os
from pathlib import Path

import pytest

from strongroom import Archive, build_session
from strongroom.schema import ORDERS, PDF_MANIFEST
from strongroom.sources.table import Table
from tests.support.jobs import (
    SAMPLE_PDFS,
    EARLY,
    GOOD,
    WRONG,
    SimulatedCrash,
    write_landing_pdfs,
    merge,
)
from tests.support.rows import connect_duckdb
from tests.support.snapshots import write_edge_case_snapshot, write_snapshot


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many short jobs, so the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def with_settings(spark):
    """Override Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(with_settings):
    """Disable automatic broadcast joins and partition coalescing so small inputs run like large ones."""
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "the archive"))


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_db(sample_folder):
    return connect_duckdb(sample_folder)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Write a snapshot of the smallest sample dataset with edge-case rows added."""
    sample_path = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"), sample_path)


@pytest.fixture(scope="session")
def awkward_db(awkward_folder):
    return connect_duckdb(awkward_folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_at(monkeypatch):
    """Run a job and simulate a crash after it writes a given table's data files but before it commits them."""

    def run_until_crash(spec, job, *args):
        original_publish = Table._publish

        def publish_or_crash(table, added, replaced, marks):
            if (table.spec.zone, table.spec.name) == (spec.zone, spec.name) and (
                added or replaced
            ):
                raise SimulatedCrash
            original_publish(table, added, replaced, marks)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Table, "_publish", publish_or_crash)
            job(*args)

    return run_until_crash


@pytest.fixture
def landed(archive):
    """Return an archive with two orders, three manifest entries and their PDFs in the landing zone."""
    merge(archive, ORDERS, ["O1"], ["O2"])
    merge(archive, PDF_MANIFEST, [GOOD, "O1"], [WRONG, "O2"], [EARLY, "O3"])
    write_landing_pdfs(archive, SAMPLE_PDFS)
    return archive
