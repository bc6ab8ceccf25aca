"""Sandboxed batch job runs: each job runs end to end on a new archive created from the snapshot.

A job that rejects its input records the failure in that archive's audit log, and its result is empty.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strongroom.errors import MissingInputError
from strongroom.functions.invoices import ARCHIVE_DIR, QUARANTINE_DIR
from strongroom.operators import csv_files
from strongroom.plans import weekly
from strongroom.plans.backfill import replay_loads
from strongroom.plans.housekeeping import keep_house, reconcile_orphans
from strongroom.plans.pdf_archival import (
    archive_documents,
    get_planned_moves,
    relocate_reconciled,
    requeue_quarantined,
    get_run_reports,
)
from strongroom.plans.structured_load import load_and_merge, load_delivery
from strongroom.queries.rehearsal import (
    DEFAULT_RUN,
    create_post_archival_archive,
    create_archive_from_snapshot,
    create_empty_archive,
    read_run_rows,
)
from strongroom.run import Run
from strongroom.schema import (
    DQ_FAILURES,
    DQ_SUMMARY,
    ENTITIES,
    LOG_TABLES,
    ORDERS,
    PDF_INDEX,
    PDF_MANIFEST,
    Entity,
)
from strongroom.session import run_in_parallel, measured
from strongroom.sources import files
from strongroom.sources.archive import Archive
from strongroom.sources.snapshot import Snapshot


def job_structured_load(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load and merge the CSV delivery, and return the data quality failures logged by the run."""
    archive = create_archive_from_snapshot(
        Snapshot(spark, folder), ENTITIES, delivery=True
    )
    with suppress(MissingInputError):
        load_delivery(archive, run)
    return read_run_rows(archive, DQ_FAILURES, run)


def job_pdf_archival(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Validate, move and index the landed documents, and return the index rows written by the run."""
    return read_run_rows(
        create_post_archival_archive(Snapshot(spark, folder), run), PDF_INDEX, run
    )


def pdf_archive_move(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run document archival and return every file in the archive folders with its checksum."""
    return _fingerprint_stored_files(
        create_post_archival_archive(Snapshot(spark, folder), run), ARCHIVE_DIR
    )


def pdf_quarantine_move(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run document archival and return every file in quarantine with its checksum."""
    return _fingerprint_stored_files(
        create_post_archival_archive(Snapshot(spark, folder), run), QUARANTINE_DIR
    )


def pdf_results_union(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run document archival and return both archived and quarantined files, each with its source path and cause."""
    archive = create_post_archival_archive(Snapshot(spark, folder), run)
    outcomes = read_run_rows(archive, PDF_INDEX, run).select(
        "file_name", "status", "archive_path"
    )
    return (
        get_planned_moves(archive, run.run_id)
        .select("file_name", "path", "cause")
        .join(outcomes, "file_name")
    )


def pdf_index_append(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run document archival and return the full index, including rows from earlier runs."""
    return create_post_archival_archive(Snapshot(spark, folder), run).read(PDF_INDEX)


def pdf_run_report(
    spark: SparkSession,
    folder: str,
    run: Run = DEFAULT_RUN,
    second_run_id: str = "run-2",
) -> DataFrame:
    """Run document archival, rerun it on the files remaining in landing, and return each run's counts."""
    snapshot = Snapshot(spark, folder)
    archive = create_post_archival_archive(snapshot, run)
    stored_files = read_run_rows(archive, PDF_INDEX, run).dropna(subset="archive_path")
    completed_moves = get_planned_moves(archive, run.run_id).join(
        stored_files, "file_name", "left_semi"
    )
    remaining_files = measured(
        snapshot.table("landing_objects")
        .select("path")
        .join(completed_moves, "path", "left_anti")
    )
    with suppress(MissingInputError):
        archive_documents(
            archive, replace(run, run_id=second_run_id), inventory=remaining_files
        )
    return get_run_reports(archive)


def job_housekeeping(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Reconcile orphans, summarise failures and purge the audit log, then return the summary table."""
    archive = create_archive_from_snapshot(
        Snapshot(spark, folder), [ORDERS], LOG_TABLES
    )
    keep_house(archive, run)
    return archive.read(DQ_SUMMARY)


def job_weekly_chain(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the load, document archival and housekeeping on one archive, and return per-table counts."""
    snapshot = Snapshot(spark, folder)
    archive = create_archive_from_snapshot(
        snapshot, ENTITIES, LOG_TABLES, delivery=True, documents=True
    )
    with suppress(MissingInputError):
        weekly.run_week(archive, run, inventory=snapshot.table("landing_objects"))
    return weekly.census(archive)


def job_quarantine_reprocess(
    spark: SparkSession,
    folder: str,
    run: Run = DEFAULT_RUN,
    second_run_id: str = "run-2",
) -> DataFrame:
    """Reprocess rejected documents after merging late orders and manifest rows, and return both statuses per file."""
    snapshot = Snapshot(spark, folder)
    second_run = replace(run, run_id=second_run_id)
    archive = create_post_archival_archive(snapshot, run)
    first_results = read_run_rows(archive, PDF_INDEX, run).select(
        "file_name", col("status").alias("first_status")
    )
    merge_tasks = [
        partial(_merge_delivered_entity, archive, run, snapshot, entity)
        for entity in (ORDERS, PDF_MANIFEST)
    ]
    run_in_parallel(
        spark,
        [
            *merge_tasks,
            lambda: files.require_success(requeue_quarantined(archive, run.run_id)),
        ],
    )
    with suppress(MissingInputError):
        archive_documents(
            archive, second_run, inventory=snapshot.table("landing_objects")
        )
    second_results = read_run_rows(archive, PDF_INDEX, second_run).select(
        "file_name", "status", "order_id", "archive_path"
    )
    return first_results.join(second_results, "file_name")


def job_relocate_reconciled(
    spark: SparkSession,
    folder: str,
    run: Run = DEFAULT_RUN,
    second_run_id: str = "run-2",
) -> DataFrame:
    """Merge the delivered orders, reconcile and archive orphans, and return the index rows with their new paths."""
    snapshot = Snapshot(spark, folder)
    archive = create_post_archival_archive(snapshot, run)
    relocation_run = Run(second_run_id, run.run_date, run.clock + timedelta(days=1))
    _merge_delivered_entity(archive, run, snapshot, ORDERS)
    reconcile_orphans(archive)
    relocate_reconciled(archive, relocation_run)
    return read_run_rows(archive, PDF_INDEX, relocation_run)


def job_backfill_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the curated tables from all past loads, and report each load's inserts, updates and rejections."""
    return replay_loads(create_empty_archive(spark), Snapshot(spark, folder).raw)


def _merge_delivered_entity(
    archive: Archive, run: Run, snapshot: Snapshot, entity: Entity
) -> None:
    lines = snapshot.table("landing_csv_lines")
    validation_results = csv_files.file_verdicts(
        csv_files.validate_lines(lines, [entity])
    )
    load_and_merge(
        archive,
        run,
        entity,
        lines,
        validation_results.filter(col("verdict") != csv_files.ACCEPTED),
    )


def _fingerprint_stored_files(archive: Archive, root_dir: str) -> DataFrame:
    fingerprints = files.fingerprint_files(
        files.list_files(archive.spark, archive.folder, [root_dir], levels=2),
        archive.folder,
    )
    return fingerprints.select(
        col("path").alias("archive_path"), *files.FINGERPRINT_SCHEMA
    )
