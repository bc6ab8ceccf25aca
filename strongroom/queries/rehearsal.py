"""Shared query helpers: the default run and sandbox archives to write to."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strongroom.errors import MissingInputError
from strongroom.plans.backfill import import_snapshot
from strongroom.plans.pdf_archival import archive_documents
from strongroom.run import Run
from strongroom.schema import (
    ORDERS,
    PDF_INDEX,
    PDF_MANIFEST,
    Entity,
    Partitioning,
    TableSpec,
)
from strongroom.session import new_scratch_path
from strongroom.sources.archive import Archive
from strongroom.sources.snapshot import Snapshot


def create_sandbox_run(run_date: date) -> Run:
    """Create a run with its clock fixed at the end of ``run_date``, so that results are reproducible."""
    return Run(
        "run-1",
        run_date,
        datetime.combine(run_date + timedelta(days=1), time.min, timezone.utc),
    )


# Used by time-dependent queries when no ``run`` is passed.
DEFAULT_RUN = create_sandbox_run(date(2024, 6, 30))


def create_empty_archive(spark: SparkSession) -> Archive:
    """Create an empty archive under the session's checkpoint directory."""
    return Archive(spark, new_scratch_path(spark, "archive"))


def create_archive_from_snapshot(
    snapshot: Snapshot,
    entities: Sequence[Entity] = (),
    logs: Sequence[TableSpec] = (),
    delivery: bool = False,
    documents: bool = False,
    stored: bool = False,
) -> Archive:
    """Create an archive containing only the selected parts of a snapshot."""
    archive = create_empty_archive(snapshot.spark)
    import_snapshot(archive, snapshot, entities, logs, delivery, documents, stored)
    return archive


def create_pre_archival_archive(snapshot: Snapshot) -> Archive:
    """Create an archive with all inputs required by the PDF archival job."""
    return create_archive_from_snapshot(
        snapshot, [ORDERS, PDF_MANIFEST], [PDF_INDEX], documents=True
    )


def create_post_archival_archive(snapshot: Snapshot, run: Run) -> Archive:
    """Create an archive and run the PDF archival job on it, ignoring failed input checks."""
    archive = create_pre_archival_archive(snapshot)
    with suppress(MissingInputError):
        archive_documents(archive, run, inventory=snapshot.table("landing_objects"))
    return archive


def read_run_rows(archive: Archive, spec: TableSpec, run: Run) -> DataFrame:
    """Read the rows that ``run`` wrote to a log table."""
    return archive.read(spec).filter(col("run_id") == run.run_id)


def write_and_read_report(
    df: DataFrame,
    name: str,
    partitioning: Partitioning | None = None,
    clustering: tuple[str, ...] = (),
) -> DataFrame:
    """Write ``df`` to a report table in a new archive and read it back."""
    spec = TableSpec(
        name,
        dict(df.dtypes),
        partitioning=partitioning,
        clustering=clustering,
        zone="reports",
    )
    table = create_empty_archive(df.sparkSession).table(spec)
    table.overwrite(df)
    return table.read()
