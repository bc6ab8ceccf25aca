"""Queries that write, maintain and summarise the data quality failure log and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators import audit_log, failure_log, quality
from strongroom.plans import housekeeping
from strongroom.plans.structured_load import log_failures
from strongroom.queries.rehearsal import (
    DEFAULT_RUN,
    create_archive_from_snapshot,
    write_and_read_report,
)
from strongroom.run import Run
from strongroom.schema import AUDIT_LOG, DQ_FAILURES, partition_by_day
from strongroom.sources.snapshot import Snapshot


def dq_failures_append(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Append the current data quality failures and return the updated failure log."""
    snapshot = Snapshot(spark, folder)
    archive = create_archive_from_snapshot(snapshot, logs=[DQ_FAILURES])
    log_failures(archive, run, quality.failures(snapshot.records))
    return archive.read(DQ_FAILURES)


def dq_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate rows from retried runs and return the compacted failure log."""
    archive = create_archive_from_snapshot(Snapshot(spark, folder), logs=[DQ_FAILURES])
    housekeeping.compact_failure_log(archive)
    return archive.read(DQ_FAILURES)


def dq_summary_weekly(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the failures logged since one week before the run date, by table and rule."""
    return failure_log.weekly_summary(
        Snapshot(spark, folder).table("dq_failures"), run.run_date
    )


def dq_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly counts of failures and failing records per rule, with the week-over-week change."""
    trend = failure_log.weekly_trend(Snapshot(spark, folder).table("dq_failures"))
    return write_and_read_report(
        trend, "dq_weekly_trend", partition_by_day("week_ending")
    )


def dq_failure_streaks(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report how many consecutive weeks each record failed a rule, and whether the failure recurred or is ongoing."""
    return failure_log.find_failure_streaks(
        Snapshot(spark, folder).table("dq_failures"), run.run_date
    )


def approx_failing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct failing records per rule, by month and overall, from stored monthly sketches."""
    sketches = failure_log.build_monthly_sketches(
        Snapshot(spark, folder).table("dq_failures")
    )
    return failure_log.estimate_failing_records(
        write_and_read_report(sketches, "failure_sketches")
    )


def purge_audit_logs(
    spark: SparkSession,
    folder: str,
    run: Run = DEFAULT_RUN,
    retention_days: int = audit_log.RETENTION_DAYS,
) -> DataFrame:
    """Purge rows older than the retention period and return the updated audit log."""
    archive = create_archive_from_snapshot(Snapshot(spark, folder), logs=[AUDIT_LOG])
    housekeeping.purge_audit_log(archive, run.clock, retention_days)
    return archive.read(AUDIT_LOG)


def run_status_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each job run's overall status from the latest outcome of each of its steps."""
    return audit_log.run_statuses(Snapshot(spark, folder).table("audit_log"))


def audit_step_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Report each job step's failure frequency and its typical and worst-case durations."""
    return audit_log.step_reliability(Snapshot(spark, folder).table("audit_log"))


def run_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each run's writes to the failure log and the index, and flag runs with no audit record."""
    snapshot = Snapshot(spark, folder)
    return audit_log.run_lineage(
        *map(snapshot.table, ("audit_log", "dq_failures", "pdf_index"))
    )
