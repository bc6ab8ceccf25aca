"""Document index queries: orphans, coverage gaps and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators import index
from strongroom.operators.documents import landed_pdfs
from strongroom.plans import housekeeping
from strongroom.queries.rehearsal import DEFAULT_RUN, create_archive_from_snapshot
from strongroom.run import Run
from strongroom.schema import ORDERS, PDF_INDEX, PDF_MANIFEST
from strongroom.sources.snapshot import Snapshot


def pdf_already_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file names already indexed as VALID, which later runs skip."""
    return index.get_valid_file_names(Snapshot(spark, folder).table("pdf_index"))


def reconcile_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Mark orphans whose order has arrived as VALID and return the updated index."""
    archive = create_archive_from_snapshot(
        Snapshot(spark, folder), [ORDERS], [PDF_INDEX]
    )
    housekeeping.reconcile_orphans(archive)
    return archive.read(PDF_INDEX)


def orphan_report(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return documents that still have no matching order, and how long they have been orphaned."""
    snapshot = Snapshot(spark, folder)
    return index.find_unresolved_orphans(
        snapshot.table("pdf_index"), snapshot.records(ORDERS), run.run_date
    )


def reconciled_relocation_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return target archive paths for reconciled documents that are still in quarantine."""
    snapshot = Snapshot(spark, folder)
    pdf_index = snapshot.table("pdf_index")
    arrived_order_ids = index.find_arrived_order_ids(
        index.get_orphan_order_ids(pdf_index), snapshot.records(ORDERS)
    )
    return index.relocation_plan(index.mark_orphans_valid(pdf_index, arrived_order_ids))


def quarantine_backlog(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return documents that were processed but never archived."""
    return index.backlog(Snapshot(spark, folder).table("pdf_index"), run.run_date)


def invoice_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly count of orders with an archived document and the value of orders without one."""
    snapshot = Snapshot(spark, folder)
    return index.coverage(snapshot.records(ORDERS), snapshot.table("pdf_index"))


def document_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the manifest, landing folder and index to find missing and unexpected files."""
    snapshot = Snapshot(spark, folder)
    landed = landed_pdfs(snapshot.table("landing_objects"))
    return index.reconcile_file_names(
        snapshot.records(PDF_MANIFEST), landed, snapshot.table("pdf_index")
    )
