"""Monitoring queries for raw loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators import history, loads, profiles
from strongroom.operators.joins import union_all
from strongroom.schema import ENTITIES, ORDER_DETAILS, ORDER_ITEMS, ORDERS, PAYMENTS
from strongroom.sources.snapshot import Snapshot

# Join and grouping keys that are prone to data skew.
_JOIN_COLUMNS = {
    ORDERS: ["customer_id"],
    ORDER_ITEMS: ["order_id", "product_id"],
    PAYMENTS: ["order_id"],
}


def enforce_not_null_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loads that a merge would reject, each with its null key count."""
    snapshot = Snapshot(spark, folder)
    return union_all(
        loads.find_rejected_loads(entity, snapshot.raw(entity)) for entity in ENTITIES
    )


def load_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return keys duplicated within a load, with the number of distinct variants before deduplication."""
    snapshot = Snapshot(spark, folder)
    return union_all(
        loads.find_duplicate_keys(entity, snapshot.raw(entity)) for entity in ENTITIES
    )


def load_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw dates, timestamps and numbers that fail to parse and become null during cleaning."""
    snapshot = Snapshot(spark, folder)
    return union_all(
        loads.find_parse_failures(entity, snapshot.raw(entity)) for entity in ENTITIES
    )


def load_stale_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders for which a later load overwrote newer source data with stale data."""
    return history.find_stale_overwrites(Snapshot(spark, folder).raw(ORDERS))


def load_volume_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Flag loads that are missing, or under half or over twice the volume of recent loads."""
    return loads.flag_volume_anomalies(Snapshot(spark, folder).raw)


def load_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Report how late orders are loaded relative to their line items, payments, returns and documents."""
    return loads.compute_order_arrival_delays(Snapshot(spark, folder).raw)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column: missing values, cardinality, length and most frequent value."""
    return profiles.profile_columns(Snapshot(spark, folder).raw, ENTITIES)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of each monetary column per load to reveal upstream unit or currency changes."""
    return profiles.estimate_amount_quantiles(
        Snapshot(spark, folder).raw, (ORDERS, *ORDER_DETAILS)
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer, order and product IDs that account for at least 1% of a raw column's values."""
    snapshot = Snapshot(spark, folder)
    values = (
        profiles.unpivot_raw_values(entity, snapshot.raw(entity), columns)
        for entity, columns in _JOIN_COLUMNS.items()
    )
    return profiles.find_frequent_values(union_all(values))
