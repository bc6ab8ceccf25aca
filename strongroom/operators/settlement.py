"""Reconcile amounts across orders, line items, payments and refunds.

Detail rows are pre-aggregated per order to avoid join skew, so a standing order with a large share
of all line items joins as one row. Sums are exact and never overflow or drop a value. A sum outside the
amount type's range is null when cast, but comparisons still use its exact value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_multiply,
    when,
)

from strongroom.functions.money import (
    SUM_PARTS,
    TOLERANCE,
    exact_sum,
    subtract_exact_sums,
    try_cast_amount,
    split_into_sum_parts,
)
from strongroom.functions.periods import days_between, month_of
from strongroom.operators.joins import skew_safe_join, union_all
from strongroom.operators.ordered import compute_exact_percentiles, with_previous_row
from strongroom.schema import (
    ORDER_DETAILS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    Entity,
    EntityReader,
)
from strongroom.session import measured

PAID = "PAID"


def get_measure_columns(entity: Entity) -> list[Column]:
    """Return the amount of an order, line item, payment or return, split into parts for exact summation."""
    return (
        split_into_sum_parts("unit_price", "quantity")
        if entity is ORDER_ITEMS
        else split_into_sum_parts(entity.amount_column)
    )


def sum_order_items(order_items_df: DataFrame) -> DataFrame:
    """Sum quantity times unit price per ``order_id``, as ``items_sum`` and ``items_sum_text``.

    Both are null if no line item has both a quantity and a unit price.
    """
    sums_df = order_items_df.groupBy("order_id").agg(
        exact_sum(get_measure_columns(ORDER_ITEMS)).alias("items_sum_text")
    )
    return sums_df.select(
        "order_id",
        try_cast_amount("items_sum_text").alias("items_sum"),
        "items_sum_text",
    )


def reconcile_order_amounts(records: EntityReader) -> DataFrame:
    """Return each order with its item, paid and refund totals, settlement state and over-refund flag."""
    sum_sources = {
        "items_sum": (ORDER_ITEMS, records(ORDER_ITEMS)),
        "paid_sum": (PAYMENTS, records(PAYMENTS).filter(col("payment_status") == PAID)),
        "refund_sum": (RETURNS, records(RETURNS)),
    }
    orders_df = records(ORDERS).select("order_id", "order_total")
    for name, (entity, details_df) in sum_sources.items():
        sums_df = details_df.groupBy("order_id").agg(
            exact_sum(get_measure_columns(entity)).alias(name)
        )
        orders_df = orders_df.join(sums_df, "order_id", "left")

    total = col("order_total")
    paid_sum = col("paid_sum")
    orders_df = orders_df.fillna("0", list(sum_sources)).withColumn(
        "balance", subtract_exact_sums(paid_sum, total.cast("string"))
    )
    state = when(total.isNull(), "UNKNOWN").when(
        col("balance") < -TOLERANCE, "UNDERPAID"
    )
    return orders_df.select(
        "order_id",
        total,
        *(try_cast_amount(name).alias(name) for name in sum_sources),
        state.when(col("balance") > TOLERANCE, "OVERPAID")
        .otherwise("SETTLED")
        .alias("state"),
        (subtract_exact_sums(col("refund_sum"), paid_sum) > TOLERANCE).alias(
            "over_refunded"
        ),
    )


def control_totals(records: EntityReader) -> DataFrame:
    """Compute row counts and amount totals per entity and order month (``unmatched`` if the order is unknown)."""

    def aggregate_entity(entity: Entity, group_key: Column) -> DataFrame:
        parts = get_measure_columns(entity)
        null_count = count_if(parts[0].isNull() & parts[1].isNull()).alias("nulls")
        sums = (F.sum(part).alias(name) for name, part in zip(SUM_PARTS, parts))
        return (
            records(entity)
            .groupBy(entity.label(), group_key)
            .agg(count("*").alias("rows"), null_count, *sums)
        )

    period = month_of("order_date").alias("period")
    per_order_df = union_all(
        aggregate_entity(entity, col("order_id")) for entity in ORDER_DETAILS
    )
    with_period_df = per_order_df.join(
        records(ORDERS).select("order_id", period), "order_id", "left"
    )
    return (
        union_all(
            [
                aggregate_entity(ORDERS, period),
                with_period_df.fillna({"period": "unmatched"}),
            ]
        )
        .groupBy("table_name", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("nulls").alias("null_values"),
            try_cast_amount(coalesce(exact_sum(SUM_PARTS), lit("0"))).alias("total"),
        )
    )


def double_charges(payments_df: DataFrame, within_days: int = 3) -> DataFrame:
    """Find duplicate charges: paid payments with the same order and amount at most ``within_days`` apart.

    Each payment is compared only with the previous one, so n identical charges produce n - 1 rows.
    """
    columns = ["payment_id", "order_id", "amount", "payment_date"]
    paid_df = (
        payments_df.filter(col("payment_status") == PAID).select(*columns).dropna()
    )
    with_previous_df = with_previous_row(
        paid_df, ["order_id", "amount"], ["payment_date", "payment_id"], "previous"
    )
    return with_previous_df.select(
        *columns,
        col("previous.payment_id").alias("previous_payment_id"),
        days_between("previous.payment_date", "payment_date").alias("days_apart"),
    ).filter(col("days_apart") <= within_days)


def price_outliers(
    order_items_df: DataFrame, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Find line items priced more than ``factor`` times above or below their product's exact median price."""
    price = col("unit_price")
    median = col("median_price")
    priced_items_df = order_items_df.filter(col("product_id").isNotNull() & (price > 0))
    medians_df = compute_exact_percentiles(
        priced_items_df, ["product_id"], "unit_price", {"median_price": 50}
    )
    is_outlier = (price > try_multiply(median, lit(factor))) | (
        try_multiply(price, lit(factor)) < median
    )
    with_median_df = skew_safe_join(
        priced_items_df,
        measured(medians_df.filter(col("value_count") >= min_lines)),
        "product_id",
        "inner",
    )
    return with_median_df.filter(is_outlier).select(
        "order_item_id", "product_id", "unit_price", "median_price"
    )
