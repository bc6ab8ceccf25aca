"""Reconstruct the order history that upserts overwrite.

Each operator first deduplicates to one row per order and load. Per-order windows and arrays are
therefore bounded by the number of loads, regardless of how many duplicates each load contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
)

from strongroom.operators.curate import deduplicate_per_load
from strongroom.operators.joins import skew_safe_join
from strongroom.schema import ORDERS

TRACKED_COLUMNS = ("customer_id", "order_date", "order_status", "order_total")


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
    order_window = Window.partitionBy("order_id").orderBy("ingest_date")
    state = struct(*TRACKED_COLUMNS)
    changes = (
        deduplicate_per_load(ORDERS, raw_orders)
        .withColumn("repeats", state.eqNullSafe(lag(state).over(order_window)))
        .filter(~col("repeats"))
    )
    return changes.select(
        "order_id",
        row_number().over(order_window).cast("bigint").alias("version_no"),
        *TRACKED_COLUMNS,
        col("ingest_date").alias("valid_from"),
        lead("ingest_date").over(order_window).alias("valid_to"),
    )


def find_stale_overwrites(raw_orders: DataFrame) -> DataFrame:
    """Find loads that overwrote an order with a version that has an older ``source_updated_at``."""
    order_window = Window.partitionBy("order_id").orderBy("ingest_date")
    versions = deduplicate_per_load(ORDERS, raw_orders).select(
        "order_id",
        "ingest_date",
        "source_updated_at",
        "order_status",
        lag("ingest_date").over(order_window).alias("replaced_ingest_date"),
        lag("source_updated_at").over(order_window).alias("replaced_updated_at"),
        lag("order_status").over(order_window).alias("replaced_status"),
        lead("ingest_date").over(order_window).isNull().alias("still_current"),
    )
    return versions.filter(col("source_updated_at") < col("replaced_updated_at"))


def get_orders_as_of(requests: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Return each requested order as of the request date, with the number of later loads that contain it."""
    order_requests = requests.filter(col("order_id").isNotNull())
    requested_orders = skew_safe_join(
        raw_orders,
        order_requests.select("order_id").distinct(),
        "order_id",
        "left_semi",
    )
    version = struct("ingest_date", "order_date", "order_status", "order_total")
    history = (
        deduplicate_per_load(ORDERS, requested_orders)
        .groupBy("order_id")
        .agg(collect_list(version).alias("versions"))
    )
    request_date = to_date("requested_at")
    known_versions = F.filter("versions", lambda v: v["ingest_date"] <= request_date)
    later_versions = F.filter("versions", lambda v: v["ingest_date"] > request_date)
    return (
        skew_safe_join(order_requests, history, "order_id")
        .withColumns(
            {
                "held": array_max(known_versions),
                "later_loads": coalesce(array_size(later_versions), lit(0)),
            }
        )
        .select("request_id", "order_id", "held.*", col("later_loads").cast("bigint"))
    )
