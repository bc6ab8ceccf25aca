"""Data quality checks on the curated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators import quality
from strongroom.operators.accounts import account_clusters
from strongroom.queries.rehearsal import DEFAULT_RUN
from strongroom.run import Run
from strongroom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PDF_MANIFEST,
    RETURNS,
)
from strongroom.sources.snapshot import Snapshot


def dq_all_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ten standard rules and return one row per failing record and rule."""
    return _failures(spark, folder, *quality.STANDARD_RULES)


def dq_invalid_customer_fk(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose customer id is null or has no matching customer."""
    return _failures(spark, folder, quality.CUSTOMER_EXISTS)


def dq_order_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose total differs from the sum of their line items by more than 1."""
    return _failures(spark, folder, quality.TOTAL_MATCHES_LINES)


def dq_amount_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments whose amount differs from the order total by more than 1."""
    return _failures(spark, folder, quality.AMOUNT_MATCHES_TOTAL)


def dq_orphan_pdf(spark: SparkSession, folder: str) -> DataFrame:
    """Find manifest rows with a null or unmatched order id, which is reported as the record id."""
    return _failures(spark, folder, quality.DOCUMENT_HAS_ORDER)


def dq_null_mandatory_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Find records with a null mandatory field across all entities."""
    return _failures(spark, folder, *quality.MANDATORY_FIELD_RULES)


def dq_null_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers with a null name."""
    return _failures(spark, folder, quality.build_mandatory_fields_rule(CUSTOMERS))


def dq_null_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with a null customer id or status, or a null or unparseable date."""
    return _failures(spark, folder, quality.build_mandatory_fields_rule(ORDERS))


def dq_null_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find line items with a null order id or product id, or a null or unparseable quantity or price."""
    return _failures(spark, folder, quality.build_mandatory_fields_rule(ORDER_ITEMS))


def dq_null_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments with a null order id, or a null or unparseable amount."""
    return _failures(spark, folder, quality.build_mandatory_fields_rule(PAYMENTS))


def dq_null_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Find returns with a null order id."""
    return _failures(spark, folder, quality.build_mandatory_fields_rule(RETURNS))


def dq_null_pdf_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Find manifest rows with a null order id."""
    return _failures(spark, folder, quality.build_mandatory_fields_rule(PDF_MANIFEST))


def dq_future_dated(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find orders and payments dated after the run date. This is not one of the standard rules."""
    return _failures(spark, folder, *quality.get_future_date_rules(run.run_date))


def dq_unknown_order_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Find line items, payments and returns that reference unknown orders, and suggest the likely match."""
    return quality.find_unknown_order_refs(Snapshot(spark, folder).records)


def dq_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pass rate of each standard rule."""
    return quality.scorecard(Snapshot(spark, folder).records)


def dq_load_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Report which failures are new, resolved or still open after the latest loads."""
    snapshot = Snapshot(spark, folder)
    return quality.diff_failures(
        quality.failures(snapshot.earlier_records), quality.failures(snapshot.records)
    )


def customer_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each account to a cluster of accounts linked by shared emails or phone numbers."""
    return account_clusters(Snapshot(spark, folder).records(CUSTOMERS))


def _failures(spark: SparkSession, folder: str, *rules: quality.Rule) -> DataFrame:
    return quality.failures(Snapshot(spark, folder).records, rules)
