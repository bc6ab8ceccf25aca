"""Data quality rules for curated records. Rules report failing records without modifying or dropping them."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, reduce
from itertools import chain, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    try_divide,
    when,
)

from strongroom.functions.cleaning import as_code
from strongroom.functions.money import amounts_differ, try_cast_amount, format_amount
from strongroom.operators.joins import skew_safe_join, union_all
from strongroom.operators.settlement import sum_order_items
from strongroom.schema import (
    CUSTOMERS,
    ENTITIES,
    ORDER_DETAILS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PDF_MANIFEST,
    Entity,
    EntityReader,
)

# Templates for the reason column of the failure log. Each {} is a placeholder for a value.
_MISSING_CUSTOMER_REASON = "customer_id {} not found in customers"
_TOTAL_MISMATCH_REASON = "order_total={} vs items_sum={}"
_AMOUNT_MISMATCH_REASON = "amount={} vs order_total={}"
_MISSING_ORDER_REASON = "PDF references an order_id not present in curated.orders"
_MISSING_FIELD_REASON = "one or more mandatory fields ({}) is NULL"
_FUTURE_DATE_REASON = "{} is in the future"


@dataclass(frozen=True)
class Rule:
    """A named data quality check for one entity. ``find`` returns each failure's ``record_id`` and ``reason``."""

    entity: Entity
    name: str
    find: Callable[[EntityReader], DataFrame]

    def check(self, records: EntityReader) -> DataFrame:
        """Evaluate the rule and return its failures in the failure log format."""
        return self.find(records).select(
            self.entity.label(),
            lit(self.name).alias("rule_name"),
            "record_id",
            "reason",
        )


def _format_reason(template: str, *values: Column | str) -> Column:
    parts = zip_longest(template.split("{}"), values, fillvalue="")
    return concat(*map(lit, chain.from_iterable(parts)))


def _select_failure_columns(
    failed_df: DataFrame, record_id: Column, reason: Column
) -> DataFrame:
    return failed_df.select(record_id.alias("record_id"), reason.alias("reason"))


def _find_orders_without_customer(records: EntityReader) -> DataFrame:
    failed_df = skew_safe_join(
        records(ORDERS),
        records(CUSTOMERS).select("customer_id"),
        "customer_id",
        "left_anti",
    )
    customer_id = coalesce("customer_id", lit("NULL"))
    return _select_failure_columns(
        failed_df,
        col("order_id"),
        _format_reason(_MISSING_CUSTOMER_REASON, customer_id),
    )


def _find_order_total_mismatches(records: EntityReader) -> DataFrame:
    total = col("order_total")
    items_sum = coalesce("items_sum_text", lit("0"))
    orders_df = (
        records(ORDERS)
        .filter(total.isNotNull())
        .join(sum_order_items(records(ORDER_ITEMS)), "order_id", "left")
    )
    # A sum that overflows the amount type always counts as a mismatch.
    failed_df = orders_df.filter(
        coalesce(amounts_differ(total, try_cast_amount(items_sum)), lit(True))
    )
    return _select_failure_columns(
        failed_df,
        col("order_id"),
        _format_reason(_TOTAL_MISMATCH_REASON, format_amount(total), items_sum),
    )


def find_mismatched_payments(payments_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return payments whose individual amount differs from the order total."""
    joined_df = skew_safe_join(
        payments_df, orders_df.select("order_id", "order_total"), "order_id", "inner"
    )
    failed_df = joined_df.filter(amounts_differ(col("amount"), col("order_total")))
    return failed_df.select("payment_id", "order_id", "amount", "order_total")


def format_payment_comparison() -> Column:
    """Format a payment's ``amount`` and ``order_total`` as a message, or null if either is null."""
    return _format_reason(
        _AMOUNT_MISMATCH_REASON,
        format_amount(col("amount")),
        format_amount(col("order_total")),
    )


def _find_payment_amount_failures(records: EntityReader) -> DataFrame:
    return _select_failure_columns(
        find_mismatched_payments(records(PAYMENTS), records(ORDERS)),
        col("payment_id"),
        format_payment_comparison(),
    )


def _find_documents_without_order(records: EntityReader) -> DataFrame:
    failed_df = skew_safe_join(
        records(PDF_MANIFEST),
        records(ORDERS).select("order_id"),
        "order_id",
        "left_anti",
    )
    return _select_failure_columns(
        failed_df, col("order_id"), _format_reason(_MISSING_ORDER_REASON)
    )


def build_mandatory_fields_rule(entity: Entity) -> Rule:
    """Build a not-null rule for the entity's mandatory fields."""

    def find_failures(records: EntityReader) -> DataFrame:
        failed_df = records(entity).filter(
            reduce(operator.or_, map(isnull, entity.mandatory))
        )
        reason = _format_reason(_MISSING_FIELD_REASON, ", ".join(entity.mandatory))
        return _select_failure_columns(
            failed_df, coalesce(entity.key, lit("UNKNOWN")), reason
        )

    return Rule(entity, "null_mandatory_field", find_failures)


def build_future_date_rule(entity: Entity, column: str, today: date) -> Rule:
    """Build a rule that flags records whose date column is after ``today``."""

    def find_failures(records: EntityReader) -> DataFrame:
        failed_df = records(entity).filter(col(column) > lit(today))
        return _select_failure_columns(
            failed_df, col(entity.key), _format_reason(_FUTURE_DATE_REASON, column)
        )

    return Rule(entity, "future_dated", find_failures)


CUSTOMER_EXISTS = Rule(ORDERS, "invalid_customer_fk", _find_orders_without_customer)
TOTAL_MATCHES_LINES = Rule(ORDERS, "order_total_mismatch", _find_order_total_mismatches)
AMOUNT_MATCHES_TOTAL = Rule(PAYMENTS, "amount_mismatch", _find_payment_amount_failures)
DOCUMENT_HAS_ORDER = Rule(PDF_MANIFEST, "orphan_pdf", _find_documents_without_order)
MANDATORY_FIELD_RULES = tuple(
    build_mandatory_fields_rule(entity) for entity in ENTITIES
)
STANDARD_RULES = (
    CUSTOMER_EXISTS,
    TOTAL_MATCHES_LINES,
    AMOUNT_MATCHES_TOTAL,
    DOCUMENT_HAS_ORDER,
    *MANDATORY_FIELD_RULES,
)


def get_future_date_rules(today: date) -> tuple[Rule, ...]:
    """Return the optional rules that flag orders and payments dated after ``today``."""
    return build_future_date_rule(ORDERS, "order_date", today), build_future_date_rule(
        PAYMENTS, "payment_date", today
    )


def failures(
    records: EntityReader, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return ``table_name``, ``rule_name``, ``record_id`` and ``reason`` for each rule violation."""
    records = cache(records)
    return union_all(rule.check(records) for rule in rules)


def scorecard(
    records: EntityReader, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Compute each rule's pass rate, including rules with no failures. The rate is null for an empty table."""
    records = cache(records)

    def count_rows_per_rule(entity: Entity) -> DataFrame:
        rule_names = lit([rule.name for rule in rules if rule.entity is entity])
        count_df = records(entity).agg(entity.label(), count("*").alias("checked"))
        return count_df.withColumn("rule_name", explode(rule_names))

    count_dfs = map(count_rows_per_rule, dict.fromkeys(rule.entity for rule in rules))
    checked_count = F.max("checked")
    failed_count = count_if(col("checked").isNull())
    return (
        union_all([failures(records, rules), *count_dfs])
        .groupBy("table_name", "rule_name")
        .agg(
            checked_count.alias("checked_rows"),
            failed_count.alias("failed_rows"),
            try_divide(checked_count - failed_count, checked_count).alias("pass_rate"),
        )
    )


def diff_failures(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two sets of failures and classify each failure as NEW, RESOLVED or PERSISTING."""
    combined_df = union_all(
        [
            before_df.withColumn("is_after", lit(False)),
            after_df.withColumn("is_after", lit(True)),
        ]
    )
    state = (
        when(bool_and("is_after"), "NEW")
        .when(bool_or("is_after"), "PERSISTING")
        .otherwise("RESOLVED")
    )
    keyed_df = combined_df.filter(col("record_id").isNotNull())
    return keyed_df.groupBy("table_name", "rule_name", "record_id").agg(
        state.alias("state")
    )


def find_unknown_order_refs(records: EntityReader) -> DataFrame:
    """Find items, payments and returns with an unknown order ID, suggesting a match if only case or padding differs."""
    order_ids_df = records(ORDERS).select("order_id")
    details_df = union_all(
        records(entity).select(
            entity.label(), col(entity.key).alias("record_id"), "order_id"
        )
        for entity in ORDER_DETAILS
    )
    unmatched_df = skew_safe_join(
        details_df.filter(col("order_id").isNotNull()),
        order_ids_df,
        "order_id",
        "left_anti",
    )
    normalized_id = as_code(col("order_id"))
    suggestions_df = order_ids_df.groupBy(normalized_id.alias("spelling")).agg(
        F.min("order_id").alias("suggested_order_id")
    )
    joined_df = skew_safe_join(
        unmatched_df.withColumn("spelling", normalized_id), suggestions_df, "spelling"
    )
    return joined_df.select("table_name", "record_id", "order_id", "suggested_order_id")
