"""Streaming jobs that validate uploaded documents and resolve orphaned index rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from strongroom.operators import documents
from strongroom.operators.joins import skew_safe_join, union_all
from strongroom.schema import (
    ORDERS,
    ORPHAN,
    PDF_MANIFEST,
    VALID,
    EntityReader,
    TableSpec,
    string_columns,
)
from strongroom.session import cached
from strongroom.sources.archive import Archive
from strongroom.streaming.batches import MicroBatch, start_stream

UPLOAD_VALIDATION_RESULTS = TableSpec(
    "upload_verdicts",
    string_columns("path", "file_name", "order_id", "status", "destination"),
    zone="live",
)
ORDER_ARRIVALS = TableSpec(
    "order_arrivals",
    {"order_id": "string", "order_first_load": "date"},
    key=("order_id",),
    clustering=("order_id",),
    zone="live",
)
ORPHANS = TableSpec(
    "orphans",
    {
        **string_columns("file_name", "order_id"),
        "orphaned_at": "timestamp",
        "status": "string",
        "order_first_load": "date",
    },
    key=("file_name", "order_id"),
    clustering=("order_id",),
    zone="live",
)


def validate_uploads(
    archive: Archive,
    objects_df: DataFrame,
    read_entity: EntityReader,
    index: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Validate each PDF in a stream of objects with ``path`` and ``content``, and record its destination.

    ``read_entity`` reloads the manifest and orders for every batch. Files marked VALID in ``index``
    are skipped. No files are moved.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        pdfs_df = documents.landed_pdfs(batch_df)
        # Filter the large tables to this batch's files first, so a small batch does not shuffle them.
        with (
            cached(pdfs_df.select("file_name").distinct()) as file_names_df,
            cached(
                read_entity(PDF_MANIFEST).join(file_names_df, "file_name", "left_semi")
            ) as manifest_df,
        ):
            orders_df = read_entity(ORDERS).join(
                manifest_df.select("order_id").distinct(), "order_id", "left_semi"
            )
            history_df = skew_safe_join(index, file_names_df, "file_name", "left_semi")
            pages_df = documents.filter_unarchived(
                documents.read_first_pages(pdfs_df), history_df
            )
            batch.append(
                UPLOAD_VALIDATION_RESULTS,
                documents.route(documents.classify(pages_df, manifest_df, orders_df)),
            )

    return start_stream(
        archive,
        "validate_uploads",
        objects_df.select("path", "content"),
        process_batch,
        every,
    )


def resolve_orphans(
    archive: Archive, index: DataFrame, raw_orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``orphans`` from streams of index rows and raw orders; either side may arrive first."""
    first_load = F.min("order_first_load")

    def get_earliest_arrivals(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").agg(first_load.alias("order_first_load"))

    def aggregate_orphans(df: DataFrame) -> DataFrame:
        return df.groupBy(*ORPHANS.key).agg(
            F.min("orphaned_at").alias("orphaned_at"),
            when(first_load.isNull(), ORPHAN).otherwise(VALID).alias("status"),
            first_load.alias("order_first_load"),
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        is_order = col("order_first_load").isNotNull()
        batch.fold(ORDER_ARRIVALS, batch_df.filter(is_order), get_earliest_arrivals)
        order_ids_df = batch_df.filter(is_order).select("order_id").distinct()
        affected_df = skew_safe_join(
            archive.read(ORPHANS), order_ids_df, "order_id", "left_semi"
        )
        with cached(
            union_all([batch_df.filter(~is_order), affected_df]).select(
                *ORPHANS.key, "orphaned_at"
            )
        ) as candidates_df:
            resolved_df = skew_safe_join(
                candidates_df, archive.read(ORDER_ARRIVALS), "order_id", "inner"
            )
            batch.fold(
                ORPHANS, union_all([candidates_df, resolved_df]), aggregate_orphans
            )

    orphans_df = index.filter(col("status") == ORPHAN).select(
        *ORPHANS.key, col("processed_at").alias("orphaned_at")
    )
    orders_df = raw_orders.select(
        "order_id", col("ingest_date").alias("order_first_load")
    )
    return start_stream(
        archive,
        "resolve_orphans",
        union_all([orphans_df, orders_df]).dropna(subset="order_id"),
        process_batch,
        every,
    )
