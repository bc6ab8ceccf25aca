"""Column profiling for raw data, using exact statistics or bounded-size, single-pass sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from strongroom.functions.cleaning import as_amount, trimmed
from strongroom.functions.money import MONEY
from strongroom.operators.joins import union_all
from strongroom.operators.ordered import compute_exact_percentiles
from strongroom.schema import Entity, EntityReader
from strongroom.session import checkpoint, counting

PERCENTILES = (1, 25, 50, 75, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500
# Number of counters in the frequent-items sketch; count error is below 0.1% of the total value count.
_TRACKED_VALUES = 5000
# Partial sketches are first merged into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def unpivot_raw_values(
    entity: Entity, raw_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot to one row per raw value: ``table_name``, ``ingest_date``, ``column_name`` and ``value``."""
    return raw_df.unpivot(
        [entity.label(), "ingest_date"],
        list(columns or entity.columns),
        "column_name",
        "value",
    )


def profile_columns(read_raw: EntityReader, entities: Sequence[Entity]) -> DataFrame:
    """Compute null, blank and exact distinct counts, maximum length and most frequent value per raw column."""
    column_key = ["table_name", "column_name"]
    values = union_all(
        unpivot_raw_values(entity, read_raw(entity)) for entity in entities
    )
    schema_columns = [
        struct(entity.label(), lit(name).alias("column_name"))
        for entity in entities
        for name in entity.columns
    ]
    placeholder_rows = values.sparkSession.range(1, numPartitions=1).select(
        inline(array(*schema_columns))
    )
    counts = union_all(
        [
            values.groupBy(*column_key, "value").count(),
            placeholder_rows.withColumn("count", lit(0)),
        ]
    )

    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    profile = counts.groupBy(*column_key).agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.sum(when(trimmed(value) == "", count).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).cast("bigint").alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
    )
    with counting(values.sparkSession, values.count()):
        return checkpoint(profile)


def find_frequent_values(values: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find values in ``unpivot_raw_values`` output that make up at least ``min_support`` of a column's non-null values.

    Values slightly below ``min_support`` may also be returned, but none below half of it.
    """
    threshold = 0.75 * min_support
    k = int(1 / threshold) + 1
    max_items_tracked = max(_TRACKED_VALUES, 20 * k)
    sketch = call_function(
        "approx_top_k_accumulate", col("value"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(k))
    return (
        values.filter(col("value").isNotNull())
        .groupBy("table_name", "column_name", spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("values"))
        .groupBy("table_name", "column_name")
        .agg(top_k.alias("frequent"), F.sum("values").alias("value_count"))
        .select(
            "table_name",
            "column_name",
            inline("frequent").alias("key_value", "approx_count"),
            "value_count",
        )
        .filter(col("approx_count") >= col("value_count") * threshold)
    )


def estimate_amount_quantiles(
    read_raw: EntityReader,
    entities: Sequence[Entity],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each entity's amounts per load. Each result is an actual input value.

    The sketch uses doubles, so a load falls back to exact percentiles if any of its amounts would
    lose precision as a double.
    """
    load_key = ["table_name", "ingest_date"]
    value = col("value")
    amounts = union_all(
        read_raw(entity).select(
            entity.label(),
            "ingest_date",
            as_amount(col(entity.amount_column)).alias("value"),
        )
        for entity in entities
    )
    estimates = checkpoint(
        amounts.groupBy(*load_key).agg(
            F.count(value).alias("value_count"),
            percentile_approx(
                value, [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
            ).alias("values"),
            bool_and(value.eqNullSafe(value.cast("double").try_cast(MONEY))).alias(
                "fits_double"
            ),
        )
    )
    quantiles = estimates.filter(col("fits_double") & (col("value_count") > 0))
    high_precision_loads = estimates.filter(~col("fits_double")).select(*load_key)
    if not high_precision_loads.isEmpty():
        named_percentiles = {f"p{percent}": percent for percent in percentiles}
        # Safe to broadcast: at most one row per entity and calendar day.
        exact = compute_exact_percentiles(
            amounts.join(broadcast(high_precision_loads), load_key, "left_semi"),
            load_key,
            "value",
            named_percentiles,
        )
        quantiles = union_all(
            [
                quantiles,
                exact.select(
                    *load_key, "value_count", array(*named_percentiles).alias("values")
                ),
            ]
        )
    percentile_map = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "values"
    )
    exploded = quantiles.select(
        *load_key,
        "value_count",
        explode(percentile_map).alias("percentile", "approx_value"),
    )
    return exploded.select(*load_key, "percentile", "value_count", "approx_value")
