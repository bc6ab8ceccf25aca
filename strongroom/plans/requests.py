"""Serve retrieval requests from an archive, using data skipping to keep small lookups cheap.

Tables are clustered by their lookup keys, but a join alone still triggers a full scan. Range predicates
covering the requested IDs are therefore pushed down, letting Parquet skip data outside those ranges.
The query plan is the same for any number of IDs; the ranges just grow wider.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from strongroom.operators import retrieval
from strongroom.operators.joins import skew_safe_join
from strongroom.schema import ORDERS, PDF_INDEX
from strongroom.session import measured
from strongroom.sources.archive import Archive
from strongroom.sources.table import Transform

FILTER_RANGES = 48


def export_orders(archive: Archive, requests: DataFrame) -> DataFrame:
    """Return all records for the requested orders from both the active and cold tiers."""
    request_filter = _build_request_filter(requests, "order_id")
    index = _filter_index_by_matching_files(archive.read(PDF_INDEX), request_filter)
    return retrieval.get_order_records(
        requests, lambda entity: request_filter(archive.records(entity)), index
    )


def find_documents(archive: Archive, requests: DataFrame) -> DataFrame:
    """Return the order and its stored document paths for each order request."""
    request_filter = _build_request_filter(requests, "order_id")
    index = _filter_index_by_matching_files(archive.read(PDF_INDEX), request_filter)
    return retrieval.get_order_documents(
        requests, request_filter(archive.records(ORDERS)), index
    )


def find_orders(archive: Archive, requests: DataFrame) -> DataFrame:
    """Return the orders within the requested date range for each customer request."""
    orders = _build_request_filter(requests, "customer_id")(archive.records(ORDERS))
    index = _filter_index_by_matching_files(
        archive.read(PDF_INDEX), _build_request_filter(orders, "order_id")
    )
    return retrieval.get_customer_orders(requests, orders, index)


def _build_request_filter(requests: DataFrame, column: str) -> Transform:
    """Build a range filter matching a superset of the requested IDs. It is a no-op on tables without ``column``."""
    partitions = (
        requests.select(column)
        .dropna()
        .distinct()
        .repartitionByRange(FILTER_RANGES, column)
    )
    partitions = (
        partitions.withColumn("slice", spark_partition_id())
        .groupBy("slice")
        .agg(F.min(column), F.max(column))
    )
    range_predicates = (
        col(column).between(min_id, max_id)
        for _, min_id, max_id in partitions.collect()
    )
    in_any_range = reduce(operator.or_, range_predicates, lit(False))
    return lambda df: df.filter(in_any_range) if column in df.columns else df


def _filter_index_by_matching_files(
    index: DataFrame, request_filter: Transform
) -> DataFrame:
    """Return all index rows for files matching ``request_filter``, since a later row may reassign a file to another order."""
    return skew_safe_join(
        index,
        measured(request_filter(index).select("file_name").distinct()),
        "file_name",
        "left_semi",
    )
