"""PDF archival job: discover, validate, move and index new PDFs.

Moving files and writing the index cannot be done atomically, so a run persists its move plan, with
each file's checksum, before moving anything. If it fails after that point, the next attempt replays
the plan. Moves are idempotent: those already completed count as successful.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from strongroom.errors import MissingInputError
from strongroom.functions import invoices
from strongroom.functions.pdf_text import PageReader, first_page
from strongroom.operators import documents
from strongroom.operators.index import relocation_plan, get_valid_file_names
from strongroom.operators.joins import union_all
from strongroom.plans.auditing import audited
from strongroom.run import Run
from strongroom.schema import (
    FAILED,
    INVALID,
    NO_OP,
    ORDERS,
    ORPHAN,
    PDF_INDEX,
    PDF_MANIFEST,
    SUCCESS,
    VALID,
    TableSpec,
    partition_by_day,
    string_columns,
)
from strongroom.session import checkpoint
from strongroom.sources import files
from strongroom.sources.archive import Archive
from strongroom.sources.table import create_empty_df

logger = logging.getLogger(__name__)

DOCUMENT_MOVES = TableSpec(
    "document_moves",
    {
        **string_columns(
            "path",
            "destination",
            "file_name",
            "order_id",
            "filename_order_date",
            "status",
            "cause",
        ),
        **files.FINGERPRINT_SCHEMA,
        "page_count": "bigint",
        **string_columns("parse_error", "parse_detail", "run_id"),
        "planned_at": "timestamp",
    },
    partitioning=partition_by_day("planned_at", "planned_day"),
)

# Each run writes one row with its initial counts and one with its result counts.
_INITIAL_COUNT_COLUMNS = ("landed_pdfs", "already_valid", "new_files")
_RESULT_COUNT_COLUMNS = (
    "processed_files",
    "valid_files",
    "invalid_files",
    "orphan_files",
    "failed_files",
    "unreadable_valid",
)
DOCUMENT_RUNS = TableSpec(
    "document_runs",
    {
        **string_columns("run_id", "outcome"),
        **dict.fromkeys(_INITIAL_COUNT_COLUMNS + _RESULT_COUNT_COLUMNS, "bigint"),
    },
)


@audited("pdf_archival")
def archive_documents(
    archive: Archive,
    run: Run,
    inventory: DataFrame | None = None,
    reader: PageReader = first_page,
) -> str:
    """Move each new PDF from landing to the archive or to quarantine, and index it.

    ``inventory`` is a listing of the landing folder with a ``path`` column, such as an object
    store's inventory report; if omitted, the folder is listed. A file that cannot be read or moved,
    or that was replaced after validation, is indexed as FAILED and stays in landing for the next run
    without failing this one. Returns NO_OP if there was nothing to process.
    """
    return _resume_or_start(
        archive, run, lambda: plan_moves(archive, run, inventory, reader)
    )


@audited("relocation")
def relocate_reconciled(archive: Archive, run: Run) -> str:
    """Move reconciled orphans from quarantine into the archive, and index them under their new paths.

    Orphans skipped file name and content validation, so only those that pass both checks are moved.
    Invalid or unreadable files stay in quarantine. The run ID must not match that of any archival run.
    """

    def plan_relocation() -> bool:
        candidates = relocation_plan(archive.read(PDF_INDEX)).dropna(
            subset="target_path"
        )
        moves = candidates.withColumnsRenamed(
            {"current_path": "path", "target_path": "destination"}
        )
        order_id_matches = coalesce(documents.content_order_id(), "order_id") == col(
            "order_id"
        )
        valid_moves = checkpoint(
            files.inspect_files(moves, archive.folder).filter(
                col("error").isNull() & order_id_matches
            )
        )
        if valid_moves.isEmpty():
            return False
        filename_date = invoices.name_date(col("file_name"))
        result_columns = {
            "status": lit(VALID),
            "cause": lit("RECONCILED"),
            "filename_order_date": filename_date,
        }
        _store_moves(archive, run, valid_moves.withColumns(result_columns))
        return True

    return _resume_or_start(archive, run, plan_relocation)


def plan_moves(
    archive: Archive,
    run: Run,
    inventory: DataFrame | None = None,
    reader: PageReader = first_page,
) -> bool:
    """Check the inputs, classify new files and persist the move plan. Return False if there are no new files."""
    if inventory is None:
        inventory = checkpoint(
            files.list_files(archive.spark, archive.folder, [invoices.LANDING_DIR])
        )
    manifest = archive.records(PDF_MANIFEST)
    orders = archive.records(ORDERS)
    objects = inventory.select("path").filter(invoices.is_landed(col("path")))
    index = archive.read(PDF_INDEX)
    for error_code, df in (
        ("NO_ORDERS", orders),
        ("NO_MANIFEST", manifest),
        ("NO_OBJECTS", objects),
    ):
        if df.isEmpty():
            _write_initial_report(
                archive,
                run,
                archive.spark.range(1, numPartitions=1).select(
                    lit(FAILED).alias("outcome")
                ),
            )
            raise MissingInputError(f"documents cannot be validated: {error_code}")

    landed = documents.landed_pdfs(objects)
    new_files = checkpoint(documents.new_files(landed, index))
    indicator_dfs = (
        df.select(lit(1).alias(name))
        for name, df in zip(
            _INITIAL_COUNT_COLUMNS, (landed, get_valid_file_names(index), new_files)
        )
    )
    initial_counts = union_all(indicator_dfs).agg(
        *(count(name).alias(name) for name in _INITIAL_COUNT_COLUMNS)
    )
    _write_initial_report(
        archive,
        run,
        initial_counts.withColumn("outcome", when(col("new_files") == 0, NO_OP)),
    )
    if new_files.isEmpty():
        return False
    pages = files.inspect_files(new_files, archive.folder, reader).withColumn(
        "fetched", col("error").isNull()
    )
    parse_error = when(col("fetched"), col("parse_error")).otherwise("FETCH_ERROR")
    pages = pages.withColumns(
        {"parse_error": parse_error, "parse_detail": coalesce("error", "parse_detail")}
    )
    _store_moves(
        archive,
        run,
        documents.route(
            documents.classify(pages, manifest, orders, distinct_names=True)
        ),
    )
    return True


def get_run_reports(archive: Archive) -> DataFrame:
    """Return each run's ``outcome`` (null until it finishes), initial counts and result counts."""
    counts = (
        coalesce(F.max(name), lit(0)).alias(name)
        for name in _INITIAL_COUNT_COLUMNS + _RESULT_COUNT_COLUMNS
    )
    return (
        archive.read(DOCUMENT_RUNS)
        .groupBy("run_id")
        .agg(F.max("outcome").alias("outcome"), *counts)
    )


def get_planned_moves(archive: Archive, run_id: str) -> DataFrame:
    """Return a run's move plan, with each file's source, destination, cause and checksum."""
    return archive.read(DOCUMENT_MOVES).filter(col("run_id") == run_id)


def execute_moves(archive: Archive, run: Run) -> None:
    """Execute the run's planned moves, then index each file with its resulting status."""
    move_results = files.move_files(
        get_planned_moves(archive, run.run_id), archive.folder, "path", "destination"
    )
    status = documents.indexed_status()
    is_unreadable = col("page_count").isNull()
    conditions = [
        lit(True),
        *(status == value for value in (VALID, INVALID, ORPHAN, FAILED)),
    ]
    conditions.append((status == VALID) & is_unreadable)
    result_counts = move_results.agg(
        *(
            count_if(condition).alias(name)
            for name, condition in zip(_RESULT_COUNT_COLUMNS, conditions)
        )
    )
    archive.table(DOCUMENT_RUNS).append(
        _build_report_row(run, result_counts.withColumn("outcome", lit(SUCCESS)))
    )
    archive.table(PDF_INDEX).append(
        documents.index_rows(move_results, run), marks={run.run_id: 1}
    )
    if failed_count := move_results.filter(col("error").isNotNull()).count():
        logger.warning(
            "%d files could not be moved and stay in landing for the next run",
            failed_count,
        )


def requeue_quarantined(archive: Archive, run_id: str) -> DataFrame:
    """Move a run's quarantined files back to their landing paths so that the next run revalidates them.

    Orphans that have since been reconciled are skipped because the index references them. Returns
    the moves, each with its ``error`` if any.
    """
    quarantined = get_planned_moves(archive, run_id).filter(
        col("destination").startswith(f"{invoices.QUARANTINE_DIR}/")
    )
    unarchived = documents.filter_unarchived(quarantined, archive.read(PDF_INDEX))
    return files.move_files(unarchived, archive.folder, "destination", "path")


def _write_initial_report(
    archive: Archive, run: Run, initial_counts: DataFrame
) -> None:
    """Write the run's initial report row, replacing any rows from an earlier attempt."""
    archive.table(DOCUMENT_RUNS).replace_where(
        col("run_id") == run.run_id, _build_report_row(run, initial_counts)
    )


def _build_report_row(run: Run, counts: DataFrame) -> DataFrame:
    empty_report = create_empty_df(counts.sparkSession, DOCUMENT_RUNS.columns)
    return union_all([empty_report, counts.withColumn("run_id", lit(run.run_id))])


def _store_moves(archive: Archive, run: Run, moves: DataFrame) -> None:
    archive.table(DOCUMENT_MOVES).append(
        run.stamp(moves, "planned_at"), marks={run.run_id: 1}
    )


def _resume_or_start(
    archive: Archive, run: Run, create_plan: Callable[[], bool]
) -> str:
    """Resume every run that was planned but not indexed, then plan and execute ``run`` if it is new."""
    planned_runs = archive.table(DOCUMENT_MOVES).marks()
    indexed_runs = archive.table(PDF_INDEX).marks()
    pending_run_ids = [run_id for run_id in planned_runs if run_id not in indexed_runs]
    for run_id in pending_run_ids:
        execute_moves(archive, replace(run, run_id=run_id))
    if run.run_id not in planned_runs and create_plan():
        execute_moves(archive, run)
        return SUCCESS
    return SUCCESS if pending_run_ids else NO_OP
