"""Verify the integrity of stored documents and restore them on request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, when

from strongroom.functions import invoices
from strongroom.operators.curate import deduplicate_by_ranking
from strongroom.operators.index import stored_documents
from strongroom.operators.joins import skew_safe_join
from strongroom.plans.pdf_archival import DOCUMENT_MOVES
from strongroom.schema import PDF_INDEX
from strongroom.sources import files
from strongroom.sources.archive import Archive

RESTORE_DIR = "restore"

# Directory levels above an archived document: year, month and order.
ARCHIVE_DEPTH = 3


def audit_files(
    archive: Archive, run_id: str | None = None, inventory: DataFrame | None = None
) -> DataFrame:
    """Compare the archive and quarantine folders with the index, optionally filtered to one run.

    Each expected or actual ``archive_path`` is reported as OK, MISSING, UNINDEXED, CHANGED since it
    landed, or UNREADABLE. The checksum comparison is skipped for files indexed without one. The audit
    is read-only. The folders are listed unless ``inventory`` provides the ``path`` of every object.
    """
    checksums = archive.read(DOCUMENT_MOVES).select(
        "file_name", "run_id", col("sha256").alias("recorded")
    )
    indexed = skew_safe_join(
        _read_index(archive, run_id).dropna(subset="archive_path"),
        checksums,
        ["file_name", "run_id"],
    )
    # A requeued file exists only at its latest path, and each path holds only the latest file written to it.
    sort_columns = ["processed_at", "run_id", "order_id"]
    latest_moves = deduplicate_by_ranking(
        indexed, ["file_name", "recorded"], [*sort_columns, "archive_path"]
    )
    expected = deduplicate_by_ranking(
        latest_moves, ["archive_path"], [*sort_columns, "recorded"]
    )

    root_dirs = [invoices.ARCHIVE_DIR, invoices.QUARANTINE_DIR]
    if inventory is None:
        inventory = files.list_files(
            archive.spark, archive.folder, root_dirs, ARCHIVE_DEPTH
        )
    stored_paths = inventory.select("path").filter(
        col("path").rlike(f"^({'|'.join(root_dirs)})/")
    )
    actual = files.fingerprint_files(stored_paths, archive.folder).withColumn(
        "archive_path", col("path")
    )
    state = (
        when(col("path").isNull(), "MISSING")
        .when(col("run_id").isNull(), "UNINDEXED")
        .when(col("error").isNotNull(), "UNREADABLE")
        .when(col("sha256") != col("recorded"), "CHANGED")
        .otherwise("OK")
    )
    return expected.join(actual, "archive_path", "full").select(
        "archive_path", "order_id", state.alias("state")
    )


def restore_documents(
    archive: Archive, requests: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Copy the stored documents of the requested orders to ``restore/<order id>/<file name>``.

    Files are looked up in the index, optionally filtered to one run, and copied once even if requested
    multiple times. Returns each copy's fingerprint, or its ``error`` if the copy failed.
    """
    request_counts = requests.groupBy("order_id").agg(count("*").alias("requests"))
    requested_documents = skew_safe_join(
        stored_documents(_read_index(archive, run_id)),
        request_counts,
        "order_id",
        "inner",
    )
    restore_path = concat_ws("/", lit(RESTORE_DIR), "order_id", "file_name").alias(
        "restore_path"
    )
    copies = requested_documents.select(
        "file_name", "order_id", "archive_path", restore_path, "requests"
    )
    return files.copy_files(copies, archive.folder, "archive_path", "restore_path")


def _read_index(archive: Archive, run_id: str | None) -> DataFrame:
    index = archive.read(PDF_INDEX)
    return index if run_id is None else index.filter(col("run_id") == run_id)
