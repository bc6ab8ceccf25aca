"""Sandbox runs of the streaming jobs: each processes the snapshot, stops, and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from strongroom.operators.csv_files import MALFORMED
from strongroom.operators.joins import union_all
from strongroom.plans.structured_load import FILE_VALIDATION_RESULTS
from strongroom.queries.rehearsal import (
    DEFAULT_RUN,
    create_archive_from_snapshot,
    create_empty_archive,
)
from strongroom.run import Run
from strongroom.schema import ENTITIES, ORDERS
from strongroom.sources.snapshot import Snapshot
from strongroom.streaming import documents, failures, records


def stream_csv_load(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Ingest CSV files as they land, then count files, rejected files, raw rows and distinct keys per entity."""
    archive = create_archive_from_snapshot(Snapshot(spark, folder), delivery=True)
    records.load_files(archive, lambda: run).awaitTermination()
    raw_df = union_all(
        archive.read(entity.raw_table).select(
            entity.label(), "line_no", col(entity.key).alias("key")
        )
        for entity in ENTITIES
    )
    validation_results = archive.read(FILE_VALIDATION_RESULTS).select(
        "table_name", "verdict"
    )
    by_entity = union_all([validation_results, raw_df]).groupBy("table_name")
    return by_entity.agg(
        count("verdict").alias("files"),
        count_if(col("verdict") == MALFORMED).alias("refused_files"),
        count("line_no").alias("row_count"),
        count_distinct("key").alias("distinct_keys"),
    )


def stream_merge_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of raw rows into the curated orders."""
    archive = create_empty_archive(spark)
    records.start_upsert_stream(
        archive, ORDERS, Snapshot(spark, folder).stream("raw_orders")
    ).awaitTermination()
    return archive.read(records.live_table_spec(ORDERS))


def stream_amount_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of payments whose amount does not match the order total."""
    snapshot = Snapshot(spark, folder)
    archive = create_empty_archive(spark)
    records.watch_payments(
        archive, snapshot.stream("raw_payments"), snapshot.stream("raw_orders")
    ).awaitTermination()
    return archive.read(records.AMOUNT_MISMATCHES)


def stream_pdf_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate PDFs as they are uploaded and record each file's destination."""
    snapshot = Snapshot(spark, folder)
    archive = create_empty_archive(spark)
    objects = snapshot.stream("landing_objects")
    pdf_index = snapshot.table("pdf_index")
    documents.validate_uploads(
        archive, objects, snapshot.records, pdf_index
    ).awaitTermination()
    return archive.read(documents.UPLOAD_VALIDATION_RESULTS)


def stream_orphan_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each orphan document as soon as its order arrives."""
    snapshot = Snapshot(spark, folder)
    archive = create_empty_archive(spark)
    documents.resolve_orphans(
        archive, snapshot.stream("pdf_index"), snapshot.stream("raw_orders")
    ).awaitTermination()
    return archive.read(documents.ORPHANS)


def stream_dq_trailing_week(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain rolling seven-day failure counts for each day."""
    archive = create_empty_archive(spark)
    failures.count_trailing_weeks(
        archive, Snapshot(spark, folder).stream("dq_failures")
    ).awaitTermination()
    return archive.read(failures.TRAILING_WEEKS)


def stream_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate failures into one alert per record and rule, since every run logs them again."""
    archive = create_empty_archive(spark)
    failures.raise_alerts(
        archive, Snapshot(spark, folder).stream("dq_failures")
    ).awaitTermination()
    return archive.read(failures.ALERTS)
