"""Look up archived orders and their documents for retrieval requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    row_number,
    sha2,
    to_date,
)

from strongroom.functions.money import line_value
from strongroom.functions.periods import month_of
from strongroom.operators.index import stored_documents, with_document_count
from strongroom.operators.joins import skew_safe_join, union_all
from strongroom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    EntityReader,
)
from strongroom.session import checkpoint, measured

_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "order_status",
    "order_total",
)


def get_order_documents(
    requests_df: DataFrame, orders_df: DataFrame, index_df: DataFrame
) -> DataFrame:
    """Return the order and its indexed document paths for each request that matches a known order."""
    order_requests_df = requests_df.select("request_id", "order_id")
    documents_df = stored_documents(index_df).select(
        "order_id", "file_name", "archive_path"
    )
    matched_df = skew_safe_join(
        order_requests_df, orders_df.select(*_ORDER_COLUMNS), "order_id", "inner"
    )
    # Use an inner join plus an anti join: an outer join could not split a hot order's documents across tasks.
    with_documents_df = skew_safe_join(documents_df, matched_df, "order_id", "inner")
    without_documents_df = skew_safe_join(
        matched_df, documents_df.select("order_id").distinct(), "order_id", "left_anti"
    )
    return union_all([with_documents_df, without_documents_df]).select(
        "request_id", *_ORDER_COLUMNS, "file_name", "archive_path"
    )


def get_customer_orders(
    requests_df: DataFrame, orders_df: DataFrame, index_df: DataFrame
) -> DataFrame:
    """Return the orders from ``date_from`` to ``date_to`` for each customer request. Null bounds are open-ended.

    The range filter runs on each customer's distinct order dates, and the result is joined to orders on
    customer and day. Orders of a hot key such as the guest account therefore join only to matching requests.
    """
    customer_requests_df = requests_df.select(
        "request_id", "customer_id", "date_from", "date_to"
    )
    customer_orders_df = skew_safe_join(
        orders_df.select(*_ORDER_COLUMNS),
        customer_requests_df.select("customer_id").distinct(),
        "customer_id",
        "left_semi",
    )
    order_date = col("order_date")
    date_from = col("date_from")
    date_to = col("date_to")
    candidates_df = checkpoint(
        with_document_count(customer_orders_df, index_df).withColumn(
            "day", concat_ws("", order_date)
        )
    )
    order_days_df = candidates_df.select("customer_id", "day", "order_date").distinct()
    in_range = (date_from.isNull() | (order_date >= date_from)) & (
        date_to.isNull() | (order_date <= date_to)
    )
    requested_days_df = (
        customer_requests_df.join(order_days_df, "customer_id")
        .filter(in_range)
        .select("request_id", "customer_id", "day")
    )
    return skew_safe_join(
        candidates_df, requested_days_df, ["customer_id", "day"], "inner"
    ).select("request_id", *_ORDER_COLUMNS, "documents")


def get_requested_documents(
    requests_df: DataFrame, orders_df: DataFrame, index_df: DataFrame
) -> DataFrame:
    """Return the stored documents of orders requested by ID or by customer, with a ``requests`` count."""
    order_request_dfs = [
        df.select("request_id", "order_id")
        for df in (requests_df, get_customer_orders(requests_df, orders_df, index_df))
    ]
    request_counts_df = (
        union_all(order_request_dfs)
        .groupBy("order_id")
        .agg(count_distinct("request_id").alias("requests"))
    )
    return skew_safe_join(
        stored_documents(index_df), request_counts_df, "order_id", "inner"
    )


def get_order_records(
    requests_df: DataFrame, records: EntityReader, index_df: DataFrame
) -> DataFrame:
    """Return one row per archived record related to a requested order, including the order itself."""

    def select_record_columns(
        df: DataFrame, record_type: str, key_column: str, **columns: Column
    ) -> DataFrame:
        aliased_columns = [column.alias(name) for name, column in columns.items()]
        return df.select(
            "order_id",
            lit(record_type).alias("record_type"),
            col(key_column).alias("record_id"),
            *aliased_columns,
        )

    requested_ids_df = requests_df.select("order_id").distinct()
    orders_df = measured(
        records(ORDERS)
        .select(*_ORDER_COLUMNS)
        .join(requested_ids_df, "order_id", "left_semi")
    )
    with_customer_df = skew_safe_join(
        orders_df, records(CUSTOMERS), "customer_id", "inner"
    )
    detail_dfs = [
        select_record_columns(
            records(ORDER_ITEMS), "item", "order_item_id", amount=line_value()
        ),
        select_record_columns(
            records(PAYMENTS),
            "payment",
            "payment_id",
            record_date=col("payment_date"),
            amount=col("amount"),
        ),
        select_record_columns(
            records(RETURNS),
            "return",
            "return_id",
            record_date=col("return_date"),
            amount=col("refund_amount"),
        ),
        select_record_columns(
            stored_documents(index_df),
            "document",
            "file_name",
            record_date=to_date("processed_at"),
        ),
    ]
    return union_all(
        [
            select_record_columns(
                orders_df,
                "order",
                "order_id",
                record_date=col("order_date"),
                amount=col("order_total"),
            ),
            select_record_columns(
                with_customer_df,
                "customer",
                "customer_id",
                record_date=col("created_date"),
            ),
            skew_safe_join(
                union_all(detail_dfs), orders_df.select("order_id"), "order_id", "inner"
            ),
        ]
    )


def audit_sample(
    orders_df: DataFrame, index_df: DataFrame, size: int = 25, seed: str = "audit-1"
) -> DataFrame:
    """Return a deterministic sample of ``size`` orders per month. A larger size yields a superset.

    Spark applies the rank limit in each task before the shuffle, so no task sees a whole month.
    """
    order_periods_df = orders_df.select(
        "order_id", month_of("order_date").alias("period")
    )
    sort_key = sha2(concat(lit(f"{seed}:"), "order_id"), 256)
    ranked_df = order_periods_df.withColumn(
        "draw_no", row_number().over(Window.partitionBy("period").orderBy(sort_key))
    )
    populations_df = order_periods_df.groupBy("period").agg(
        count("*").alias("population")
    )
    sample_df = ranked_df.filter(col("draw_no") <= size).join(populations_df, "period")
    columns = (
        "order_id",
        "period",
        col("draw_no").cast("bigint"),
        "population",
        "documents",
    )
    return with_document_count(sample_df, index_df).select(*columns)
