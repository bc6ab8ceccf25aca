"""Financial reconciliation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators import settlement
from strongroom.schema import ORDER_ITEMS, PAYMENTS
from strongroom.session import checkpoint
from strongroom.sources.snapshot import Snapshot


def order_items_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact sum of quantity times unit price over the line items of each order id."""
    return settlement.sum_order_items(Snapshot(spark, folder).records(ORDER_ITEMS))


def order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order against its line item, payment and refund totals, allowing for split payments."""
    return settlement.reconcile_order_amounts(Snapshot(spark, folder).records)


def monthly_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return record counts and total amounts per order month, for reconciliation with the source system."""
    return settlement.control_totals(Snapshot(spark, folder).records)


def duplicate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate payments: the same order and amount within three days."""
    return settlement.double_charges(Snapshot(spark, folder).records(PAYMENTS))


def unit_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find line items priced over 10x above or below the product median, e.g. from a misplaced decimal point."""
    prices = (
        Snapshot(spark, folder)
        .records(ORDER_ITEMS)
        .select("order_item_id", "product_id", "unit_price")
    )
    return settlement.price_outliers(checkpoint(prices))
