"""Diagnostics for raw loads: volume, duplicate keys, parse failures and arrival delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from strongroom.functions.periods import days_between
from strongroom.operators.curate import clean, drop_null_keys, get_null_key_rows
from strongroom.operators.joins import union_all
from strongroom.schema import (
    ENTITIES,
    ORDER_DETAILS,
    ORDERS,
    PDF_MANIFEST,
    Entity,
    EntityReader,
)


def find_duplicate_keys(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Find keys duplicated within a load. ``variants`` is the number of distinct rows after cleaning."""
    variants = (
        clean(entity, drop_null_keys(entity, raw_df))
        .groupBy("ingest_date", *entity.columns)
        .count()
    )
    return (
        variants.groupBy(
            entity.label(), "ingest_date", col(entity.key).alias("record_id")
        )
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter(col("row_count") > 1)
    )


def find_parse_failures(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Find non-null raw values that parse to null, using a single scan and no shuffle."""
    failure_exprs = [
        when(
            col(name).isNotNull() & field_type.read(col(name)).isNull(),
            struct(lit(name).alias("column_name"), col(name).alias("raw_value")),
        )
        for name, field_type in entity.fields.items()
        if field_type.data_type != "string"
    ]
    failures = raw_df.withColumn("lost", explode(array(*failure_exprs))).filter(
        col("lost").isNotNull()
    )
    record_id = col(entity.key).alias("record_id")
    return failures.select(
        entity.label(), "lost.column_name", record_id, "ingest_date", "lost.raw_value"
    )


def flag_volume_anomalies(
    read_raw: EntityReader, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Flag each entity's row count per load date against the median of the previous four load dates."""
    rows = union_all(
        read_raw(entity).select(entity.label(), "ingest_date") for entity in entities
    )
    names = [entity.name for entity in entities]
    daily_counts = rows.groupBy("ingest_date").agg(
        *(count_if(col("table_name") == name).alias(name) for name in names)
    )
    counts = daily_counts.unpivot("ingest_date", names, "table_name", "row_count")

    baseline_window = (
        Window.partitionBy("table_name").orderBy("ingest_date").rowsBetween(-4, -1)
    )
    count = col("row_count")
    baseline = col("baseline")
    middle_two_sum = (
        F.sum(count).over(baseline_window)
        - F.min(count).over(baseline_window)
        - F.max(count).over(baseline_window)
    )
    flag = (
        when(count == 0, "MISSING")
        .when(baseline.isNull(), "NO_BASELINE")
        .when(count < baseline / 2, "LOW")
        .when(count > baseline * 2, "HIGH")
        .otherwise("OK")
    )
    with_baseline = counts.withColumn(
        "baseline", when(F.count("*").over(baseline_window) == 4, middle_two_sum / 2)
    )
    return with_baseline.select(
        "table_name", "ingest_date", count, baseline, flag.alias("flag")
    )


def compute_order_arrival_delays(read_raw: EntityReader) -> DataFrame:
    """Count order ids per child table by days from first reference to order arrival (-1 if it never arrived)."""
    entities = (ORDERS, *ORDER_DETAILS, PDF_MANIFEST)
    occurrences = union_all(
        read_raw(entity).select(entity.label(), "order_id", "ingest_date")
        for entity in entities
    )
    child_tables = [entity.name for entity in entities if entity is not ORDERS]
    first_seen_exprs = [
        F.min(when(col("table_name") == name, col("ingest_date"))).alias(name)
        for name in (ORDERS.name, *child_tables)
    ]
    first_seen = (
        occurrences.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*first_seen_exprs)
    )
    child_arrivals = first_seen.unpivot(
        ORDERS.name, child_tables, "table_name", "since"
    ).filter(col("since").isNotNull())
    delay_days = when(isnull(ORDERS.name), -1).otherwise(
        greatest(days_between("since", ORDERS.name), lit(0))
    )
    return child_arrivals.groupBy("table_name", delay_days.alias("wait_days")).agg(
        F.count("*").alias("order_ids")
    )


def find_rejected_loads(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Find loads that cannot be merged because of null keys, with their ``null_key_rows`` count."""
    return (
        get_null_key_rows(entity, raw_df)
        .groupBy(entity.label(), "ingest_date")
        .agg(F.count("*").alias("null_key_rows"))
    )


def filter_valid_loads(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Keep only rows from loads that contain no null keys."""
    rejected_loads = broadcast(
        find_rejected_loads(entity, raw_df)
    )  # At most one row per day.
    return raw_df.join(rejected_loads, "ingest_date", "left_anti")


def build_replay_report(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Report per-load merge metrics for replaying all loads, oldest first, into an empty table.

    A key is inserted by the first valid load that contains it and updated by later ones, so the
    replay needs only a few aggregations instead of one merge per load.
    """
    merged_keys = (
        filter_valid_loads(entity, raw_df).select(entity.key, "ingest_date").distinct()
    )
    is_first_load = col("ingest_date") == F.min("ingest_date").over(
        Window.partitionBy(entity.key)
    )
    events = union_all(
        [
            raw_df.select("ingest_date", isnull(entity.key).alias("is_keyless")),
            merged_keys.select("ingest_date", is_first_load.alias("is_insert")),
        ]
    )
    load_metrics = events.groupBy(entity.label(), "ingest_date").agg(
        when(bool_or("is_keyless"), "REFUSED").otherwise("MERGED").alias("status"),
        F.count("is_keyless").alias("raw_rows"),
        count_if("is_keyless").alias("null_key_rows"),
        count_if("is_insert").alias("inserted"),
        count_if(~col("is_insert")).alias("updated"),
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("ingest_date")
    return load_metrics.withColumn(
        "rows_after", F.sum("inserted").over(cumulative_window)
    )
