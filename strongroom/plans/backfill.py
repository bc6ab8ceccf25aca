"""Backfill an archive by replaying historical loads or importing a snapshot."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strongroom.operators import loads
from strongroom.operators.curate import curate
from strongroom.operators.joins import union_all
from strongroom.schema import (
    ENTITIES,
    LOG_TABLES,
    Entity,
    EntityReader,
    TableSpec,
    string_columns,
)
from strongroom.session import run_in_parallel
from strongroom.sources import files
from strongroom.sources.archive import Archive
from strongroom.sources.delivery import CSV_LANDING, write_delivery
from strongroom.sources.snapshot import Snapshot

logger = logging.getLogger(__name__)

IMPORT_ERRORS = TableSpec(
    "import_errors", string_columns("path", "error"), zone="reports"
)


def replay_loads(
    archive: Archive, read_raw: EntityReader, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Rebuild the curated tables as if all loads had been merged in order, and return a per-load report.

    A load containing a null key is rejected entirely. Sequential merges would keep each key's deduplicated
    record from the latest valid load containing it, so each table is computed and written once, not per load.
    """

    def rebuild_table(entity: Entity) -> None:
        store_records(
            archive,
            entity,
            curate(entity, loads.filter_valid_loads(entity, read_raw(entity))),
        )

    run_in_parallel(
        archive.spark, (partial(rebuild_table, entity) for entity in entities)
    )
    return union_all(
        loads.build_replay_report(entity, read_raw(entity)) for entity in entities
    )


def store_records(archive: Archive, entity: Entity, records: DataFrame) -> None:
    """Overwrite a curated table with ``records``, setting ``_curated_at`` to the start of each ``ingest_date``."""
    timestamped_df = records.withColumn(
        "_curated_at", col("ingest_date").cast("timestamp")
    )
    with archive.displacing_cold(entity, records):
        archive.table(entity.curated_table).overwrite(timestamped_df)


def import_snapshot(
    archive: Archive,
    snapshot: Snapshot,
    entities: Sequence[Entity] = ENTITIES,
    logs: Sequence[TableSpec] = LOG_TABLES,
    delivery: bool = True,
    documents: bool = True,
    stored: bool = True,
) -> None:
    """Import a snapshot, or selected parts of it, into the archive's tables and folders.

    Objects that fail to write are recorded in the ``import_errors`` report and do not affect other objects.
    """
    steps = [
        partial(store_records, archive, entity, snapshot.records(entity))
        for entity in entities
    ]
    steps += [
        partial(archive.table(log_spec).overwrite, snapshot.table(log_spec.name))
        for log_spec in logs
    ]
    if delivery:
        lines_df = snapshot.table("landing_csv_lines").filter(
            col("path").startswith(f"{CSV_LANDING}/")
        )
        steps.append(partial(write_delivery, lines_df, archive.folder))
    should_import = {"landing_objects": documents, "stored_objects": stored}
    steps += [
        partial(_import_objects, archive, snapshot.table(name))
        for name in should_import
        if should_import[name]
    ]
    run_in_parallel(archive.spark, steps)


def _import_objects(archive: Archive, objects: DataFrame) -> None:
    failed_df = files.write_files(
        objects.dropna(subset="content"), archive.folder
    ).filter(col("error").isNotNull())
    if failed_count := failed_df.count():
        archive.table(IMPORT_ERRORS).append(failed_df)
        logger.warning(
            "%d objects could not be written; see the report %s",
            failed_count,
            IMPORT_ERRORS.name,
        )
