"""Reconcile the document index with the contents of the archive and quarantine folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from strongroom.functions import invoices
from strongroom.operators import documents
from strongroom.operators.joins import skew_safe_join
from strongroom.plans.auditing import audited
from strongroom.plans.erasure import emptied_files
from strongroom.plans.stored_files import ARCHIVE_DEPTH
from strongroom.run import Run
from strongroom.schema import (
    FAILED,
    ORDERS,
    PDF_INDEX,
    PDF_MANIFEST,
    SUCCESS,
    TableSpec,
    string_columns,
)
from strongroom.session import measured
from strongroom.sources import files
from strongroom.sources.archive import Archive

LOST_FILES = TableSpec(
    "lost_files",
    {**string_columns("archive_path", "run_id"), "noticed_at": "timestamp"},
    ("archive_path",),
    zone="reports",
)


@audited("index_repair")
def repair_index(archive: Archive, run: Run, inventory: DataFrame | None = None) -> str:
    """Add unindexed stored PDFs to the index and invalidate rows whose file is missing.

    Invalidated rows get status FAILED and a null path, so they do not block new uploads; the old path is
    recorded in the ``lost_files`` report. Unindexed files are classified like new ones, erased files are
    skipped, and no files are moved. The index is updated in a single write. The folders are listed unless
    ``inventory`` provides the ``path`` of every object currently in them.
    """
    if inventory is None:
        inventory = files.list_files(
            archive.spark, archive.folder, invoices.STORAGE_DIRS, ARCHIVE_DEPTH + 1
        )
    existing_paths_df = measured(inventory.select("path"))
    index_table = archive.table(PDF_INDEX)
    indexed_paths_df = (
        index_table.read().select(col("archive_path").alias("path")).dropna().distinct()
    )
    missing_paths_df = measured(
        indexed_paths_df.join(existing_paths_df, "path", "left_anti").toDF(
            "archive_path"
        )
    )
    archive.table(LOST_FILES).upsert(run.stamp(missing_paths_df, "noticed_at"))

    unindexed_df = documents.filter_stored_pdfs(existing_paths_df).join(
        indexed_paths_df.union(emptied_files(archive)), "path", "left_anti"
    )
    inspected_df = files.inspect_files(unindexed_df, archive.folder).filter(
        col("error").isNull()
    )
    inspected_df = inspected_df.withColumns(
        {"fetched": lit(True), "destination": col("path")}
    )
    classified_df = documents.classify(
        inspected_df, archive.records(PDF_MANIFEST), archive.records(ORDERS)
    )
    new_rows_df = measured(documents.index_rows(classified_df, run))

    def apply_repairs(df: DataFrame) -> DataFrame:
        flagged_df = skew_safe_join(
            df, missing_paths_df.withColumn("lost", lit(True)), "archive_path"
        )
        is_unaffected = col("lost").isNull()
        status = when(is_unaffected, col("status")).otherwise(FAILED)
        updated_df = flagged_df.withColumns(
            {"status": status, "archive_path": when(is_unaffected, col("archive_path"))}
        )
        return updated_df.drop("lost").unionByName(new_rows_df)

    index_table.revise(
        lambda df: skew_safe_join(df, missing_paths_df, "archive_path", "left_semi"),
        apply_repairs,
    )
    return SUCCESS
