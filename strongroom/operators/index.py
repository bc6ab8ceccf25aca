"""Operators on the document index, which has one row per file processing attempt."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from strongroom.functions import invoices
from strongroom.functions.money import exact_sum, try_cast_amount, split_into_sum_parts
from strongroom.functions.periods import age_in_days, month_of
from strongroom.operators.curate import deduplicate_by_ranking
from strongroom.operators.joins import skew_safe_join, union_all
from strongroom.schema import ORPHAN, VALID

# Files not requested for this many days are eligible to leave the standard storage tier.
IDLE_DAYS = 90


def get_valid_file_names(index: DataFrame) -> DataFrame:
    """Return each distinct ``file_name`` that was ever indexed as VALID."""
    return index.filter(col("status") == VALID).select("file_name").distinct()


def stored_documents(index: DataFrame) -> DataFrame:
    """Return ``processed_at``, ``archive_path`` and ``order_id`` from the latest VALID row per ``file_name``."""
    valid_rows = index.filter(col("status") == VALID)
    return deduplicate_by_ranking(
        valid_rows, ["file_name"], ["processed_at", "archive_path", "order_id"]
    )


def with_document_count(orders: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``documents``, the number of stored documents per order. Expects unique order ids."""
    counts = (
        stored_documents(index).groupBy("order_id").agg(count("*").alias("documents"))
    )
    return orders.join(counts, "order_id", "left").fillna({"documents": 0})


def get_orphan_order_ids(index: DataFrame) -> DataFrame:
    """Return each distinct ``order_id`` referenced by an ORPHAN row."""
    return index.filter(col("status") == ORPHAN).select("order_id").distinct()


def find_arrived_order_ids(orphan_order_ids: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the ids in ``orphan_order_ids`` that now exist in ``orders``."""
    return orders.select("order_id").join(orphan_order_ids, "order_id", "left_semi")


def mark_orphans_valid(index: DataFrame, arrived_order_ids: DataFrame) -> DataFrame:
    """Set ORPHAN rows matching ``arrived_order_ids`` to VALID, leaving the rest of the index unchanged."""
    flagged = skew_safe_join(
        index, arrived_order_ids.withColumn("arrived", lit(True)), "order_id"
    )
    status = when(col("arrived") & (col("status") == ORPHAN), VALID).otherwise(
        col("status")
    )
    return flagged.withColumn("status", status).select(*index.columns)


def find_unresolved_orphans(
    index: DataFrame, orders: DataFrame, today: date
) -> DataFrame:
    """Return ORPHAN rows whose order is still missing, with their age in days."""
    unresolved = skew_safe_join(
        index.filter(col("status") == ORPHAN),
        orders.select("order_id"),
        "order_id",
        "left_anti",
    )
    age = age_in_days("processed_at", today).alias("age_days")
    return unresolved.select(
        "file_name", "order_id", "archive_path", "run_id", "processed_at", age
    )


def relocation_plan(index: DataFrame) -> DataFrame:
    """Plan an action for each VALID document in quarantine: MOVE if its name matches the order id, else REVIEW."""
    file_name = col("file_name")
    name_matches_order = invoices.name_order_id(file_name) == col("order_id")
    return (
        stored_documents(index)
        .filter(col("archive_path").startswith("quarantine/"))
        .select(
            file_name,
            "order_id",
            col("archive_path").alias("current_path"),
            when(name_matches_order, "MOVE").otherwise("REVIEW").alias("action"),
            when(name_matches_order, invoices.archive_path(file_name)).alias(
                "target_path"
            ),
        )
    )


def build_lifecycle_plan(
    objects: DataFrame, index: DataFrame, requests: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the ``role``, ``last_used`` timestamp and lifecycle ``action`` of each stored object.

    Files stored or requested since ``cutoff`` get KEEP. The rest get COLD, or EXPIRE if they are copies
    of a document whose indexed file still exists. A copy never expires if the indexed file is missing.
    """
    objects = objects.select(
        "path",
        "size_bytes",
        "stored_at",
        invoices.file_name(col("path")).alias("file_name"),
    )
    documents = stored_documents(index).withColumnRenamed("archive_path", "path")
    latest_requests = requests.groupBy("order_id").agg(
        F.max("requested_at").alias("requested_at")
    )
    current_paths = skew_safe_join(documents, latest_requests, "order_id").groupBy(
        "path"
    )
    current_paths = current_paths.agg(
        F.max("requested_at").alias("requested_at"), lit(True).alias("is_current")
    )
    existing_documents = skew_safe_join(
        documents, objects.select("path"), "path", "left_semi"
    )
    existing_documents = existing_documents.select(
        "file_name", lit(True).alias("is_copy")
    )
    flagged = skew_safe_join(
        objects.join(current_paths, "path", "left"), existing_documents, "file_name"
    )

    role = (
        when(col("is_current"), "CURRENT")
        .when(col("is_copy"), "SUPERSEDED")
        .otherwise("OTHER")
    )
    last_used = greatest("stored_at", "requested_at")
    action = (
        when(last_used >= cutoff, "KEEP")
        .when(role == "SUPERSEDED", "EXPIRE")
        .otherwise("COLD")
    )
    return flagged.select(
        "path",
        "size_bytes",
        role.alias("role"),
        last_used.alias("last_used"),
        action.alias("action"),
    )


def backlog(index: DataFrame, today: date) -> DataFrame:
    """Return files that were processed but never became VALID, with their attempt count and latest status."""
    attempts = index.groupBy("file_name", "run_id").agg(
        F.min("processed_at").alias("first"),
        F.max(struct("processed_at", "status")).alias("last"),
        bool_or(col("status") == VALID).alias("archived"),
    )
    files = attempts.groupBy("file_name").agg(
        count("*").alias("attempts"),
        F.min("first").alias("first_processed_at"),
        F.max("last")["processed_at"].alias("last_processed_at"),
        F.max("last")["status"].alias("last_status"),
        bool_or("archived").alias("archived"),
    )
    unarchived = files.filter(~col("archived")).drop("archived")
    return unarchived.withColumn("age_days", age_in_days("first_processed_at", today))


def coverage(orders: DataFrame, index: DataFrame) -> DataFrame:
    """Compute, per order month, the fraction of orders with a stored document and the total value of those without."""
    has_document = col("documents") > 0
    uncovered_total = exact_sum(
        when(~has_document, part) for part in split_into_sum_parts("order_total")
    )
    return (
        with_document_count(orders, index)
        .groupBy(month_of("order_date").alias("period"))
        .agg(
            count("*").alias("order_count"),
            count_if(has_document).alias("covered_orders"),
            (count_if(has_document) / count("*")).alias("coverage"),
            try_cast_amount(coalesce(uncovered_total, lit("0"))).alias(
                "uncovered_total"
            ),
        )
    )


def reconcile_file_names(
    manifest: DataFrame, landed: DataFrame, index: DataFrame
) -> DataFrame:
    """Return the ``state`` of every file name found in the manifest, the landing folder or the index."""
    occurrences = union_all(
        [
            manifest.select("file_name", "order_id", lit(True).alias("announced")),
            landed.select("file_name", "path"),
            index.select("file_name", "status"),
        ]
    )
    landed_copies = count("path")
    index_rows = count("status")
    is_archived = bool_or(col("status") == VALID)
    state = (
        when(count("announced") == 0, "UNLISTED")
        .when(is_archived & (landed_copies > 0), "RESENT")
        .when(is_archived, "ARCHIVED")
        .when(landed_copies > 0, "WAITING")
        .when(index_rows > 0, "REJECTED")
        .otherwise("MISSING")
    )
    return occurrences.groupBy("file_name").agg(
        F.max("order_id").alias("manifest_order_id"),
        landed_copies.alias("landed_copies"),
        index_rows.alias("index_rows"),
        state.alias("state"),
    )
