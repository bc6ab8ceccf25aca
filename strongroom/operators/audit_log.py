"""Summarise job runs and their steps from the audit log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
)

from strongroom.errors import SettingsError
from strongroom.operators.joins import union_all
from strongroom.operators.ordered import compute_exact_percentiles
from strongroom.schema import FAILED, NO_OP, SUCCESS, UPSTREAM_FAILED, VALID

RETENTION_DAYS = 90

# Step outcomes that determine a run's status, highest precedence first.
_DECIDING_OUTCOMES = (NO_OP, FAILED, UPSTREAM_FAILED)


def retention_cutoff(now: datetime, retention_days: int) -> datetime:
    """Return the earliest start time within the retention period."""
    if not isinstance(retention_days, int) or retention_days < 0:
        raise SettingsError(
            f"the retention must be a number of days, not {retention_days!r}"
        )
    return now - timedelta(days=retention_days)


def is_expired(now: datetime, retention_days: int) -> Column:
    """Return whether a row started before the retention cutoff, or null (not expired) if it never started."""
    return col("started_at") < lit(retention_cutoff(now, retention_days))


def run_statuses(audit_log: DataFrame) -> DataFrame:
    """Derive each run's status from the latest outcome of each of its steps."""
    latest_attempt = F.max(
        struct(coalesce("ended_at", "started_at").alias("at"), "status")
    )
    steps = (
        audit_log.distinct()
        .groupBy("job_id", "run_id", "task_id")
        .agg(latest_attempt["status"].alias("outcome"), count("*").alias("attempts"))
    )
    status_candidates = [
        when(bool_or(col("outcome") == outcome), outcome)
        for outcome in _DECIDING_OUTCOMES
    ]
    return steps.groupBy("job_id", "run_id").agg(
        coalesce(*status_candidates, lit(SUCCESS)).alias("status"),
        count("*").alias("step_count"),
        F.sum("attempts").alias("attempts"),
    )


def step_reliability(audit_log: DataFrame) -> DataFrame:
    """Return each step's attempt and failure counts, and its exact median, 95th percentile and maximum duration."""
    step_keys = ["job_id", "task_id"]
    completed = audit_log.filter(
        col("task_id").isNotNull() & (col("ended_at") >= col("started_at"))
    )
    attempts = completed.distinct().withColumn(
        "micros", unix_micros("ended_at") - unix_micros("started_at")
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    failures = attempts.groupBy(*step_keys).agg(
        count_if(col("status") == FAILED).alias("failed_attempts")
    )
    return (
        compute_exact_percentiles(attempts, step_keys, "micros", percentiles)
        .join(failures, step_keys)
        .select(
            *step_keys,
            col("value_count").alias("attempts"),
            "failed_attempts",
            *((col(name) / 1e6).alias(name) for name in percentiles),
        )
    )


def run_lineage(
    audit_log: DataFrame, failure_log: DataFrame, index: DataFrame
) -> DataFrame:
    """Summarise each run's writes to the audit log, failure log and index, and flag runs with no audit record."""

    def build_write_metrics(timestamp_col: str, count_alias: str) -> list[Column]:
        return [
            count("*").alias(count_alias),
            F.min(timestamp_col).alias("first_write"),
            F.max(timestamp_col).alias("last_write"),
        ]

    is_valid = bool_or(col("status") == VALID).cast("bigint")
    log_metrics = union_all(
        [
            audit_log.groupBy("run_id").agg(count("*").alias("audit_rows")),
            failure_log.groupBy("run_id").agg(
                *build_write_metrics("checked_at", "failure_rows")
            ),
            index.groupBy("run_id", "file_name").agg(
                *build_write_metrics("processed_at", "index_rows"),
                is_valid.alias("valid_files"),
            ),
        ]
    )
    count_cols = ("audit_rows", "failure_rows", "index_rows", "valid_files")
    return log_metrics.groupBy("run_id").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
        F.min("first_write").alias("first_write"),
        F.max("last_write").alias("last_write"),
        (count("audit_rows") == 0).alias("unaudited"),
    )
