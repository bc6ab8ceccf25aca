"""Aggregations over the data quality failure log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    to_date,
    unix_date,
    xxhash64,
)

from strongroom.functions.periods import month_of, week_ending, week_start
from strongroom.operators.joins import union_all

RULE_KEY = ("table_name", "rule_name")
FAILURE_KEY = (*RULE_KEY, "record_id")
WEEK = timedelta(days=7)

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14


def weekly_summary(failures: DataFrame, run_date: date) -> DataFrame:
    """Count failures per table and rule since midnight a week before ``run_date``, with no upper bound."""
    recent = failures.filter(
        col("checked_at") >= lit(run_date - WEEK).cast("timestamp")
    )
    return recent.groupBy(lit(run_date).alias("week_ending"), *RULE_KEY).agg(
        count("*").alias("failure_count")
    )


def weekly_trend(failures: DataFrame) -> DataFrame:
    """Count failures and distinct records per calendar week and rule, with the week-over-week change in failures."""
    record_counts = failures.groupBy(
        week_ending("checked_at").alias("week_ending"), *FAILURE_KEY
    ).count()
    weekly_counts = record_counts.groupBy("week_ending", *RULE_KEY).agg(
        F.sum("count").alias("failure_count"),
        count("record_id").alias("distinct_records"),
    )
    previous_week_window = (
        Window.partitionBy(*RULE_KEY)
        .orderBy(unix_date("week_ending"))
        .rangeBetween(-7, -7)
    )
    previous_count = coalesce(F.sum("failure_count").over(previous_week_window), lit(0))
    return weekly_counts.withColumn(
        "count_change", col("failure_count") - previous_count
    )


def trailing_weeks(failures: DataFrame) -> DataFrame:
    """Compute daily rolling failure counts per rule over the seven days before each ``week_ending`` date.

    Rows are pre-aggregated by day, so only the daily counts are exploded into seven periods.
    """
    daily_counts = failures.groupBy(
        to_date("checked_at").alias("day"), *RULE_KEY
    ).count()
    periods = daily_counts.withColumn(
        "week_ending", explode(sequence(date_add("day", 1), date_add("day", 7)))
    )
    return periods.groupBy("week_ending", *RULE_KEY).agg(
        F.sum("count").alias("failure_count")
    )


def find_failure_streaks(failures: DataFrame, run_date: date) -> DataFrame:
    """Find streaks of consecutive weeks in which a record failed a rule, and flag those still open."""
    keyed_failures = failures.filter(col("record_id").isNotNull())
    failure_weeks = keyed_failures.select(
        *FAILURE_KEY, week_start("checked_at").alias("week")
    ).distinct()
    # Gaps and islands: shifting each week back by its row number gives consecutive weeks the same anchor.
    row_number = F.row_number().over(Window.partitionBy(*FAILURE_KEY).orderBy("week"))
    streaks = (
        failure_weeks.withColumn("anchor", date_sub("week", row_number * 7))
        .groupBy(*FAILURE_KEY, "anchor")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").alias("weeks"),
        )
    )
    return streaks.select(
        *FAILURE_KEY,
        F.row_number()
        .over(Window.partitionBy(*FAILURE_KEY).orderBy("first_week"))
        .cast("bigint")
        .alias("streak_no"),
        "first_week",
        "last_week",
        "weeks",
        (col("last_week") >= week_start(lit(run_date - WEEK))).alias("is_open"),
    )


def find_superseded_attempts(failures: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``checked_at`` of attempts superseded by a later attempt of the same run."""
    attempts = failures.select("run_id", "checked_at").distinct()
    latest_attempts = attempts.groupBy("run_id").agg(
        F.max("checked_at").alias("checked_at")
    )
    return attempts.join(latest_attempts, ["run_id", "checked_at"], "left_anti")


def build_monthly_sketches(failures: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the failing records per rule and month."""
    # Ids are hashed first because the sketch would ignore the empty string.
    sketch = hll_sketch_agg(xxhash64("record_id"), _SKETCH_BITS)
    keyed_failures = failures.filter(col("record_id").isNotNull())
    return keyed_failures.groupBy(
        *RULE_KEY, month_of("checked_at").alias("period")
    ).agg(sketch.alias("sketch"))


def estimate_failing_records(sketches: DataFrame) -> DataFrame:
    """Estimate distinct failing records per rule from the sketches, for each month and overall (``all``)."""
    periods = union_all([sketches, sketches.withColumn("period", lit("all"))])
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return periods.groupBy(*RULE_KEY, "period").agg(estimate.alias("approx_records"))
