"""Queries that retrieve records and documents from the archive."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from strongroom.errors import MissingInputError
from strongroom.operators import history, retrieval
from strongroom.operators.joins import union_all
from strongroom.plans import bundles, cold_storage
from strongroom.plans.stored_files import restore_documents
from strongroom.plans.structured_load import load_delivery
from strongroom.queries.rehearsal import (
    DEFAULT_RUN,
    create_post_archival_archive,
    create_archive_from_snapshot,
    write_and_read_report,
)
from strongroom.run import Run
from strongroom.schema import ENTITIES, ORDERS, PDF_INDEX
from strongroom.sources.files import require_success
from strongroom.sources.snapshot import Snapshot


def retrieve_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order and its archived document paths for each order request."""
    snapshot = Snapshot(spark, folder)
    requests = snapshot.table("retrieval_requests")
    pdf_index = snapshot.table("pdf_index")
    return retrieval.get_order_documents(requests, snapshot.records(ORDERS), pdf_index)


def retrieve_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer's orders within the requested date range for each customer request."""
    snapshot = Snapshot(spark, folder)
    requests = snapshot.table("retrieval_requests")
    pdf_index = snapshot.table("pdf_index")
    return retrieval.get_customer_orders(requests, snapshot.records(ORDERS), pdf_index)


def retrieve_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Export each requested order with its customer, line items, payments, returns and documents."""
    snapshot = Snapshot(spark, folder)
    export_df = retrieval.get_order_records(
        snapshot.table("retrieval_requests"),
        snapshot.records,
        snapshot.table("pdf_index"),
    )
    return write_and_read_report(
        export_df, "order_export", clustering=("order_id", "record_type")
    )


def retrieve_order_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived version of each requested order as of the request date."""
    snapshot = Snapshot(spark, folder)
    return history.get_orders_as_of(
        snapshot.table("retrieval_requests"), snapshot.raw(ORDERS)
    )


def retrieve_document_bytes(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Archive the landed documents, then restore the requested ones through the index and checksum them."""
    snapshot = Snapshot(spark, folder)
    restored_df = restore_documents(
        create_post_archival_archive(snapshot, run),
        snapshot.table("retrieval_requests"),
        run.run_id,
    )
    require_success(restored_df)
    return restored_df.drop("error")


def retrieve_from_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the stored documents into bundles, then restore the requested ones using only the bundles."""
    snapshot = Snapshot(spark, folder)
    archive = create_archive_from_snapshot(snapshot, [ORDERS], [PDF_INDEX], stored=True)
    bundles.pack_stored_documents(archive)
    return bundles.restore_from_bundles(
        archive, snapshot.table("retrieval_requests")
    ).drop("error")


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 25 orders per month for auditors to check against the documents."""
    snapshot = Snapshot(spark, folder)
    return retrieval.audit_sample(snapshot.records(ORDERS), snapshot.table("pdf_index"))


def archive_cold_orders(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Move orders older than a year and their child records to cold storage, and return each record's tier."""
    archive = create_archive_from_snapshot(Snapshot(spark, folder), cold_storage.TIERED)
    cold_storage.move_cold_orders(archive, run.run_date)
    return cold_storage.tiers(archive).drop("amount")


def job_cold_recall(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load the delivery into an archive with cold tables and return each record's tier before and after."""
    archive = create_archive_from_snapshot(
        Snapshot(spark, folder), ENTITIES, delivery=True
    )
    join_keys = ["table_name", "record_id"]
    cold_storage.move_cold_orders(archive, run.run_date)
    tiers_before = cold_storage.tiers(archive).select(
        *join_keys, col("tier").alias("tier_before")
    )
    with suppress(MissingInputError):
        load_delivery(archive, run)
    loaded_key_dfs = (
        archive.read(entity.raw_table).select(entity.label(), entity.key)
        for entity in cold_storage.TIERED
    )
    merged_keys = (
        union_all(df.toDF(*join_keys) for df in loaded_key_dfs)
        .distinct()
        .withColumn("merged", lit(True))
    )
    tiers_after = (
        cold_storage.tiers(archive)
        .join(tiers_before, join_keys, "left")
        .join(merged_keys, join_keys, "left")
        .fillna({"merged": False})
    )
    return tiers_after.select(
        *join_keys, "order_id", "tier_before", "tier", "merged", "amount"
    )
