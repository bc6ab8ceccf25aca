"""Streaming jobs that aggregate the data quality failure log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from strongroom.operators.failure_log import FAILURE_KEY, RULE_KEY, trailing_weeks
from strongroom.schema import DQ_SUMMARY, TableSpec, partition_by_month, string_columns
from strongroom.sources.archive import Archive
from strongroom.streaming.batches import MicroBatch, start_stream

TRAILING_WEEKS = replace(
    DQ_SUMMARY,
    name="dq_trailing_weeks",
    partitioning=partition_by_month("week_ending"),
    zone="live",
)
ALERTS = TableSpec(
    "alerts",
    {
        **string_columns(*FAILURE_KEY),
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "log_rows": "bigint",
        "last_reason": "string",
    },
    key=FAILURE_KEY,
    clustering=FAILURE_KEY,
    zone="live",
)


def count_trailing_weeks(
    archive: Archive, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a rolling count, per day and rule, of the failures logged in the preceding seven days."""

    def sum_failure_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*TRAILING_WEEKS.key).agg(
            F.sum("failure_count").alias("failure_count")
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch.fold(TRAILING_WEEKS, trailing_weeks(batch_df), sum_failure_counts)

    return start_stream(
        archive,
        "count_trailing_weeks",
        log.select(*RULE_KEY, "checked_at"),
        process_batch,
        every,
    )


def raise_alerts(
    archive: Archive, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert per failing record and rule. Later log rows update it instead of creating duplicates."""

    def aggregate_alerts(df: DataFrame) -> DataFrame:
        latest_failure = F.max(struct("last_seen", "last_reason"))
        return df.groupBy(*FAILURE_KEY).agg(
            F.min("first_seen").alias("first_seen"),
            latest_failure["last_seen"].alias("last_seen"),
            F.sum("log_rows").alias("log_rows"),
            latest_failure["last_reason"].alias("last_reason"),
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch.fold(ALERTS, batch_df, aggregate_alerts)

    failures_df = log.dropna(subset="record_id").select(
        *FAILURE_KEY, "checked_at", "checked_at", lit(1), "reason"
    )
    return start_stream(
        archive, "raise_alerts", failures_df.toDF(*ALERTS.columns), process_batch, every
    )
