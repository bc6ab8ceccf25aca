"""Weekly housekeeping of the operations tables. Each step is a single idempotent table write."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql.functions import col, lit

from strongroom.operators import audit_log, failure_log
from strongroom.operators.audit_log import RETENTION_DAYS
from strongroom.operators.index import (
    mark_orphans_valid,
    find_arrived_order_ids,
    get_orphan_order_ids,
)
from strongroom.operators.joins import skew_safe_join
from strongroom.plans.auditing import audited
from strongroom.run import Run
from strongroom.schema import (
    AUDIT_LOG,
    DQ_FAILURES,
    DQ_SUMMARY,
    ORDERS,
    ORPHAN,
    PDF_INDEX,
    SUCCESS,
)
from strongroom.session import measured
from strongroom.sources.archive import Archive


@audited("housekeeping")
def keep_house(archive: Archive, run: Run, retention_days: int = RETENTION_DAYS) -> str:
    """Reconcile orphan documents, summarise the week's failures and purge old audit rows."""
    audit_log.retention_cutoff(run.clock, retention_days)
    reconcile_orphans(archive)
    summarise_week(archive, run.run_date)
    purge_audit_log(archive, run.clock, retention_days)
    return SUCCESS


def reconcile_orphans(archive: Archive) -> None:
    """Mark ORPHAN index rows as VALID once their order has arrived. Files are not moved."""
    index_table = archive.table(PDF_INDEX)
    arrived_ids_df = measured(
        find_arrived_order_ids(
            measured(get_orphan_order_ids(index_table.read())), archive.records(ORDERS)
        )
    )
    index_table.replace_matching(
        arrived_ids_df.withColumn("status", lit(ORPHAN)),
        lambda df: mark_orphans_valid(df, arrived_ids_df),
    )


def summarise_week(archive: Archive, run_date: date) -> None:
    """Write the failure counts for the week ending on ``run_date``, overwriting only that week."""
    recent_failures_df = archive.table(DQ_FAILURES).read(
        first_day=run_date - failure_log.WEEK
    )
    summary_df = failure_log.weekly_summary(recent_failures_df, run_date)
    archive.table(DQ_SUMMARY).replace_where(col("week_ending") == run_date, summary_df)


def purge_audit_log(
    archive: Archive, now: datetime, retention_days: int = RETENTION_DAYS
) -> None:
    """Delete audit rows whose start time is before the retention cutoff.

    Partitions cannot simply be dropped: a run's execution date may be much earlier than its start time.
    """
    archive.table(AUDIT_LOG).replace_where(audit_log.is_expired(now, retention_days))


def compact_failure_log(archive: Archive) -> None:
    """Delete failure rows superseded by a later attempt of the same run."""
    failures_table = archive.table(DQ_FAILURES)
    superseded_df = measured(
        failure_log.find_superseded_attempts(failures_table.read())
    )
    failures_table.revise(
        lambda df: skew_safe_join(
            df, superseded_df, superseded_df.columns, "left_semi"
        ),
        lambda df: skew_safe_join(
            df, superseded_df, superseded_df.columns, "left_anti"
        ),
    )
