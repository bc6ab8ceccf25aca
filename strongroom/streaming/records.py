"""Streaming jobs that ingest delivered files and process raw rows."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from threading import Thread

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.money import MONEY
from strongroom.operators import csv_files
from strongroom.operators.curate import clean, latest, get_null_key_rows
from strongroom.operators.joins import skew_safe_join, union_all
from strongroom.operators.quality import find_mismatched_payments
from strongroom.plans.structured_load import BAD_LINES, FILE_VALIDATION_RESULTS
from strongroom.run import Run
from strongroom.schema import (
    ENTITIES,
    ORDERS,
    PAYMENTS,
    Entity,
    TableSpec,
    partition_by_month,
    string_columns,
)
from strongroom.session import cached, run_in_parallel
from strongroom.sources.archive import Archive
from strongroom.sources.delivery import (
    copy_unreadable_files,
    numbered_lines,
    stream_delivery,
)
from strongroom.sources.folder import Folder
from strongroom.streaming.batches import STREAMS_DIR, MicroBatch, start_stream

logger = logging.getLogger(__name__)

# How often a running stream polls for files that Spark's own file listing skips.
_COPY_INTERVAL_SECONDS = 10

AMOUNT_MISMATCHES = TableSpec(
    "amount_mismatches",
    {**string_columns("payment_id", "order_id"), "amount": MONEY, "order_total": MONEY},
    key=("payment_id",),
    clustering=("order_id",),
    zone="live",
)


def live_table_spec(entity: Entity, prefix: str = "") -> TableSpec:
    """Return an entity's live table spec. It includes ``ingest_date`` so late, older rows cannot replace newer ones."""
    columns = {**entity.types, "ingest_date": "date"}
    return replace(
        entity.curated_table, name=prefix + entity.name, columns=columns, zone="live"
    )


def null_key_table_spec(entity: Entity) -> TableSpec:
    """Return the spec of the table where a stream quarantines raw rows with a null key."""
    return TableSpec(
        f"keyless_{entity.name}",
        entity.raw_types,
        partitioning=partition_by_month("ingest_date"),
        zone="live",
    )


def load_files(
    archive: Archive, get_current_run: Callable[[], Run], every: str | None = None
) -> StreamingQuery:
    """Append CSV records to the raw tables as files arrive in ``landing/csv``.

    A file with any malformed line is rejected in full and reported. ``get_current_run`` supplies each batch's
    ingestion date and audit metadata. Each path is loaded only once, so a corrected file needs a new name.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with numbered_lines(batch_df) as lines_df:
            _load_lines(lines_df, batch, get_current_run())

    def poll_unreadable_files() -> None:
        while query.isActive:
            time.sleep(_COPY_INTERVAL_SECONDS)
            try:
                copy_unreadable_files(spark, archive.folder, staging_dir)
            except OSError:
                logger.exception("some delivered files could not be copied yet")

    spark = archive.spark
    staging_dir = Folder(f"{archive.folder.uri}/{STREAMS_DIR}/load_files_copies")
    copy_unreadable_files(spark, archive.folder, staging_dir)
    query = start_stream(
        archive,
        "load_files",
        stream_delivery(spark, archive.folder, staging_dir),
        process_batch,
        every,
    )
    if every:
        Thread(target=poll_unreadable_files, daemon=True).start()
    return query


def start_upsert_stream(
    archive: Archive, entity: Entity, raw_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw rows into the entity's live table. Rows may arrive out of order."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch.append(null_key_table_spec(entity), get_null_key_rows(entity, batch_df))
        batch.fold(
            live_table_spec(entity), clean(entity, batch_df), partial(latest, entity)
        )

    return start_stream(
        archive, f"keep_{entity.name}_current", raw_df, process_batch, every
    )


def watch_payments(
    archive: Archive,
    raw_payments: DataFrame,
    raw_orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``amount_mismatches`` as payments and orders are inserted or updated.

    Each batch revalidates only the payments it affects, directly or through their order.
    """
    specs = {
        entity: live_table_spec(entity, prefix="watched_")
        for entity in (PAYMENTS, ORDERS)
    }

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        updates_by_entity = {
            entity: batch_df.filter(col("table_name") == entity.name)
            for entity in specs
        }
        upserts = (
            partial(
                batch.fold,
                spec,
                clean(entity, updates_by_entity[entity]),
                partial(latest, entity),
            )
            for entity, spec in specs.items()
        )
        run_in_parallel(archive.spark, upserts)
        payments_df, orders_df = (archive.read(spec) for spec in specs.values())
        matched_df = union_all(
            skew_safe_join(
                payments_df,
                updates_df.select(entity.key).distinct(),
                entity.key,
                "left_semi",
            )
            for entity, updates_df in updates_by_entity.items()
        )
        with cached(
            matched_df.select("payment_id", "order_id", "amount").distinct()
        ) as affected_df:
            archive.table(AMOUNT_MISMATCHES).replace_keys(
                affected_df, find_mismatched_payments(affected_df, orders_df)
            )

    combined_df = union_all(
        [
            raw_payments.select(PAYMENTS.label(), "*"),
            raw_orders.select(ORDERS.label(), "*"),
        ]
    )
    return start_stream(archive, "watch_payments", combined_df, process_batch, every)


def _load_lines(lines_df: DataFrame, batch: MicroBatch, run: Run) -> None:
    with (
        cached(
            csv_files.file_verdicts(csv_files.validate_lines(lines_df))
        ) as validation_df,
        cached(
            csv_files.filter_to_rejected_files(lines_df, validation_df)
        ) as rejected_lines_df,
    ):
        batch.append(FILE_VALIDATION_RESULTS, run.stamp(validation_df, "checked_at"))
        malformed_files_df = validation_df.filter(col("verdict") == csv_files.MALFORMED)

        def load_entity(entity: Entity) -> None:
            records_df = csv_files.parse_records(entity, lines_df, malformed_files_df)
            batch.append(
                entity.raw_table,
                records_df.withColumn("ingest_date", lit(run.run_date)),
            )

        log_bad_lines = partial(
            batch.append,
            BAD_LINES,
            run.stamp(csv_files.get_invalid_lines(rejected_lines_df), "checked_at"),
        )
        run_in_parallel(
            lines_df.sparkSession,
            [log_bad_lines, *(partial(load_entity, entity) for entity in ENTITIES)],
        )
