"""Queries that show raw values alongside a column function's output, for manual inspection of a feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from strongroom.functions import cleaning, invoices, money, periods
from strongroom.operators import audit_log, documents, quality
from strongroom.operators.curate import clean
from strongroom.operators.joins import skew_safe_join
from strongroom.queries.rehearsal import DEFAULT_RUN
from strongroom.run import Run
from strongroom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PDF_MANIFEST,
    Entity,
)
from strongroom.sources.snapshot import Snapshot


def trimmed_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Trim leading and trailing whitespace from each raw email."""
    return _parse_raw_column(
        Snapshot(spark, folder), CUSTOMERS, "email", cleaning.trimmed
    )


def country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and uppercase each raw country value."""
    return _parse_raw_column(
        Snapshot(spark, folder), CUSTOMERS, "country", cleaning.as_code
    )


def order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw order date, returning null if invalid."""
    return _parse_raw_column(
        Snapshot(spark, folder), ORDERS, "order_date", cleaning.as_date
    )


def update_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each order's raw update time as a timestamp, returning null if invalid."""
    return _parse_raw_column(
        Snapshot(spark, folder), ORDERS, "source_updated_at", cleaning.as_time
    )


def quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw quantity as an integer, returning null if invalid."""
    return _parse_raw_column(
        Snapshot(spark, folder), ORDER_ITEMS, "quantity", cleaning.as_integer
    )


def unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw unit price as a decimal, returning null if invalid."""
    return _parse_raw_column(
        Snapshot(spark, folder), ORDER_ITEMS, "unit_price", cleaning.as_amount
    )


def plain_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Format each raw order total as it appears in failure reasons."""
    totals = _parse_raw_column(
        Snapshot(spark, folder), ORDERS, "order_total", cleaning.as_amount
    )
    return totals.withColumn("value", money.format_amount(col("value")))


def payment_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """Format a message comparing each raw payment to its order total, or null if either amount is missing."""
    return _join_payments_to_order_totals(Snapshot(spark, folder)).select(
        "payment_id", quality.format_payment_comparison().alias("text")
    )


def payment_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each raw payment differs from its order total by more than the tolerance."""
    is_mismatch = money.amounts_differ(col("amount"), col("order_total")).alias(
        "disagrees"
    )
    return _join_payments_to_order_totals(Snapshot(spark, folder)).select(
        "payment_id", "amount", "order_total", is_mismatch
    )


def filing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the order id for each raw manifest row, falling back to the id in the file name."""
    resolved_order_id = invoices.filed_order_id(
        col("order_id"), col("file_name")
    ).alias("filed_order_id")
    return (
        Snapshot(spark, folder)
        .raw(PDF_MANIFEST)
        .select("file_name", "order_id", resolved_order_id)
    )


def invoice_names(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the order id and date digits from each file name in the manifest."""
    file_name = col("file_name")
    parts = invoices.name_order_id(file_name).alias(
        "name_order_id"
    ), invoices.name_date(file_name).alias("name_date")
    return Snapshot(spark, folder).raw(PDF_MANIFEST).select(file_name, *parts)


def storage_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive path (used if valid) and quarantine path (used if invalid) for each manifest entry."""
    file_name = col("file_name")
    paths = invoices.archive_path(file_name).alias(
        "archive_path"
    ), invoices.quarantine_path(file_name).alias("quarantine_path")
    return Snapshot(spark, folder).raw(PDF_MANIFEST).select(file_name, *paths)


def object_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed object's file name and whether it is treated as a PDF."""
    path = col("path")
    objects = Snapshot(spark, folder).table("landing_objects")
    return objects.select(
        path,
        invoices.file_name(path).alias("file_name"),
        invoices.is_pdf(path).alias("is_pdf"),
    )


def printed_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the order id from the first page of each landed PDF."""
    pages = documents.read_first_pages(
        documents.landed_pdfs(Snapshot(spark, folder).table("landing_objects"))
    )
    return pages.select("path", documents.content_order_id().alias("content_order_id"))


def audit_row_ages(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each audit row's week-ending date, age in days, and whether it is past the retention period."""
    audit_df = Snapshot(spark, folder).table("audit_log")
    return audit_df.select(
        "run_id",
        "started_at",
        periods.week_ending("started_at").alias("week_ending"),
        periods.age_in_days("started_at", run.run_date).alias("age_days"),
        audit_log.is_expired(run.clock, audit_log.RETENTION_DAYS).alias("expired"),
    )


def stamped_failures(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return mandatory field failures for orders as they would be logged, with run id and timestamp."""
    return run.stamp(
        quality.failures(
            Snapshot(spark, folder).records,
            [quality.build_mandatory_fields_rule(ORDERS)],
        ),
        "checked_at",
    )


def _parse_raw_column(
    snapshot: Snapshot, entity: Entity, column: str, parse: Callable[[Column], Column]
) -> DataFrame:
    return (
        snapshot.raw(entity)
        .select(entity.key, column, parse(col(column)))
        .toDF("record_id", "raw_value", "value")
    )


def _join_payments_to_order_totals(snapshot: Snapshot) -> DataFrame:
    totals = snapshot.records(ORDERS).select("order_id", "order_total")
    return skew_safe_join(clean(PAYMENTS, snapshot.raw(PAYMENTS)), totals, "order_id")
