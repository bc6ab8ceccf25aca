"""Queries that clean and merge raw loads, and reconstruct the history that merges overwrite."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from strongroom.errors import NullKeyError
from strongroom.operators import history
from strongroom.operators.curate import build_change_feed, clean, curate
from strongroom.operators.joins import skew_safe_join, union_all
from strongroom.plans.backfill import store_records
from strongroom.plans.structured_load import merge_load
from strongroom.queries.rehearsal import (
    DEFAULT_RUN,
    create_empty_archive,
    write_and_read_report,
)
from strongroom.run import Run
from strongroom.schema import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PDF_MANIFEST,
    RETURNS,
    Entity,
)
from strongroom.sources.snapshot import Snapshot

logger = logging.getLogger(__name__)


def clean_customers(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Clean raw customers: trim the email, parse the creation date and normalise the country code."""
    return _clean_entity(Snapshot(spark, folder), CUSTOMERS, run)


def clean_orders(spark: SparkSession, folder: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Clean raw orders: parse the date, total and update time, and normalise the status code."""
    return _clean_entity(Snapshot(spark, folder), ORDERS, run)


def clean_order_items(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Clean raw order items: parse the quantity as an integer and the price as an exact amount."""
    return _clean_entity(Snapshot(spark, folder), ORDER_ITEMS, run)


def clean_payments(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Clean raw payments: parse the date and amount, and normalise the method and status codes."""
    return _clean_entity(Snapshot(spark, folder), PAYMENTS, run)


def clean_returns(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Clean raw returns: parse the date and refund amount."""
    return _clean_entity(Snapshot(spark, folder), RETURNS, run)


def clean_pdf_manifest(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Clean raw manifest rows: normalise the type code and parse the creation date."""
    return _clean_entity(Snapshot(spark, folder), PDF_MANIFEST, run)


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one deduplicated row per order from the latest load containing it, with that load's ingest date."""
    return Snapshot(spark, folder).records(ORDERS)


def merge_customers(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert the latest load into the customers from earlier loads and return the result."""
    return _merged(Snapshot(spark, folder), CUSTOMERS, run)


def merge_orders(spark: SparkSession, folder: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Upsert the latest load into the orders from earlier loads and return the result."""
    return _merged(Snapshot(spark, folder), ORDERS, run)


def merge_order_items(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert the latest load into the order items from earlier loads and return the result."""
    return _merged(Snapshot(spark, folder), ORDER_ITEMS, run)


def merge_payments(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert the latest load into the payments from earlier loads and return the result."""
    return _merged(Snapshot(spark, folder), PAYMENTS, run)


def merge_returns(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert the latest load into the returns from earlier loads and return the result."""
    return _merged(Snapshot(spark, folder), RETURNS, run)


def merge_pdf_manifest(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert the latest load into the manifest from earlier loads and return the result."""
    return _merged(Snapshot(spark, folder), PDF_MANIFEST, run)


def merge_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts and actual value changes in each entity's latest load, including updates to null."""
    snapshot = Snapshot(spark, folder)

    def get_entity_changes(entity: Entity) -> DataFrame:
        latest_load = snapshot.newest_load(entity)
        previous_rows = skew_safe_join(
            snapshot.earlier_loads(entity),
            latest_load.select(entity.key).distinct(),
            entity.key,
            "left_semi",
        )
        return build_change_feed(
            entity, curate(entity, previous_rows), curate(entity, latest_load)
        )

    return union_all(map(get_entity_changes, ENTITIES))


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each order with its effective date range, stored clustered by order ID."""
    versions = history.order_versions(Snapshot(spark, folder).raw(ORDERS))
    return write_and_read_report(versions, "order_versions", clustering=("order_id",))


def _clean_entity(snapshot: Snapshot, entity: Entity, run: Run) -> DataFrame:
    return clean(entity, snapshot.raw(entity)).withColumn("_curated_at", lit(run.clock))


def _merged(snapshot: Snapshot, entity: Entity, run: Run) -> DataFrame:
    archive = create_empty_archive(snapshot.spark)
    store_records(archive, entity, snapshot.earlier_records(entity))
    try:
        merge_load(archive, entity, snapshot.newest_load(entity), run.clock)
    except NullKeyError as error:
        logger.warning("%s", error)
    return archive.records(entity)
