"""Ordered computations over groups that may be too large for one task.

A window function processes a whole group in one task. These operators instead split rows into range
partitions of similar size, apply the window within each, and carry over the result from the group's
earlier partitions. Only a partition's first group can start in an earlier one, so there is at most
one carryover row per partition, regardless of data size. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from strongroom.operators.joins import skew_safe_join
from strongroom.session import checkpoint

_SLICE, _CARRIED = "_slice", "_carried"


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value_col`` within each group, including the current row."""
    partitioned = _range_partition(df, group_by, order_by)
    carryover_window = (
        Window.partitionBy(*group_by)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = partitioned.groupBy(*group_by, _SLICE).agg(
        F.sum(F.sum(value_col)).over(carryover_window).alias(_CARRIED)
    )
    cumulative_window = (
        Window.partitionBy(*group_by, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(value_col).over(cumulative_window) + coalesce(_CARRIED, lit(0))
    return _join_partition_carryover(partitioned, carryover, group_by).select(
        *df.columns, total.alias(output_col)
    )


def with_previous_row(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a struct of the previous row's ``order_by`` columns, or null for a group's first row."""
    partitioned = _range_partition(df, group_by, order_by)
    sort_key = struct(*order_by)
    range_key = struct(*group_by, *order_by)
    boundary_rows = partitioned.groupBy(_SLICE).agg(
        inline(array(F.min(range_key), F.max(range_key)))
    )
    carryover_window = Window.partitionBy(*group_by).orderBy(_SLICE)
    carryover = boundary_rows.groupBy(*group_by, _SLICE).agg(
        lag(F.max(sort_key)).over(carryover_window).alias(_CARRIED)
    )
    previous = coalesce(
        lag(sort_key).over(Window.partitionBy(*group_by, _SLICE).orderBy(*order_by)),
        _CARRIED,
    )
    return _join_partition_carryover(partitioned, carryover, group_by).select(
        *df.columns, previous.alias(output_col)
    )


def compute_exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``value_count`` and each named percentile p per group, using the nearest rank ceil(p / 100 * count).

    Rows are pre-aggregated by value, so only distinct values are sorted. Nulls are ignored.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    ranked = with_running_total(counts, group_by, [value_col], "count", "place")
    group_sizes = ranked.groupBy(*group_by).agg(F.sum("count").alias("value_count"))
    percentile_exprs = [
        F.min(
            when(col("place") * 100 >= col("value_count") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        skew_safe_join(ranked, group_sizes, group_by, "inner")
        .groupBy(*group_by, "value_count")
        .agg(*percentile_exprs)
    )


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure both downstream reads see the same partitions.
    return checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )


def _join_partition_carryover(
    partitioned: DataFrame, carryover: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    broadcast_carryover = broadcast(
        carryover.filter(col(_CARRIED).isNotNull())
    )  # At most one row per partition.
    # Keep one task per range partition; hash partitioning could send several ranges of a skewed group to one task.
    repartitioned = partitioned.repartitionById(
        partitioned.rdd.getNumPartitions() or 1, _SLICE
    )
    return repartitioned.join(broadcast_carryover, [*group_by, _SLICE], "left")
