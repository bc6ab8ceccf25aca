"""The weekly load: CSV delivery -> raw tables -> curated tables -> data quality failures."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from strongroom.errors import MissingInputError
from strongroom.operators import csv_files, quality
from strongroom.operators.curate import curate, require_keys
from strongroom.plans.auditing import audited
from strongroom.plans.cold_storage import settle_tiers
from strongroom.run import Run
from strongroom.schema import (
    DQ_FAILURES,
    ENTITIES,
    SUCCESS,
    Entity,
    TableSpec,
    partition_by_day,
    string_columns,
)
from strongroom.session import cached, run_in_parallel, measured
from strongroom.sources.archive import Archive
from strongroom.sources.delivery import read_delivery

logger = logging.getLogger(__name__)

_RUN_METADATA_SCHEMA = {"run_id": "string", "checked_at": "timestamp"}
FILE_VALIDATION_RESULTS = TableSpec(
    "csv_file_verdicts",
    {
        **string_columns("path", "table_name"),
        **dict.fromkeys(
            ("records", "malformed_lines", "null_key_lines", "first_bad_line"), "bigint"
        ),
        "header_matches": "boolean",
        "verdict": "string",
        **_RUN_METADATA_SCHEMA,
    },
    partitioning=partition_by_day("checked_at", "checked_day"),
)
BAD_LINES = TableSpec(
    "csv_bad_lines",
    {
        "path": "string",
        "line_no": "bigint",
        **string_columns("table_name", "fault", "line"),
        **_RUN_METADATA_SCHEMA,
    },
    partitioning=partition_by_day("checked_at", "checked_day"),
)


@audited("structured_load")
def load_delivery(
    archive: Archive, run: Run, rules: Sequence[quality.Rule] = quality.STANDARD_RULES
) -> str:
    """Load and merge the files under ``landing/csv``, and log records that fail the data quality ``rules``.

    A malformed line or a null key rejects the entire file. Nothing is merged unless every entity has
    an accepted file. Data quality failures are only logged: the records stay in the curated tables.
    An incoming row replaces the row with the same key in either storage tier, and every record is
    then moved to its order's tier.

    Every step overwrites the output of an earlier attempt, so an interrupted run is safe to retry.
    """
    with read_delivery(archive.spark, archive.folder) as lines:
        validation_results = validate_delivery(archive, run, lines)
        _require_every_entity(validation_results)
        rejected_files = validation_results.filter(col("verdict") != csv_files.ACCEPTED)
        merge_tasks = (
            partial(load_and_merge, archive, run, entity, lines, rejected_files)
            for entity in ENTITIES
        )
        run_in_parallel(archive.spark, merge_tasks)
    settle_tiers(archive)
    log_failures(archive, run, quality.failures(archive.records, rules))
    return SUCCESS


def validate_delivery(archive: Archive, run: Run, lines: DataFrame) -> DataFrame:
    """Return per-file validation results, and write them and the invalid lines to the report tables."""
    validation_results = measured(
        csv_files.file_verdicts(csv_files.validate_lines(lines))
    )
    with cached(
        csv_files.filter_to_rejected_files(lines, validation_results)
    ) as rejected_file_lines:
        reports = {
            FILE_VALIDATION_RESULTS: validation_results,
            BAD_LINES: csv_files.get_invalid_lines(rejected_file_lines),
        }
        run_in_parallel(
            archive.spark,
            (
                partial(_overwrite_run_rows, archive, run, *report)
                for report in reports.items()
            ),
        )
    return validation_results


def load_raw(archive: Archive, run: Run, lines: DataFrame) -> None:
    """Overwrite the raw tables with all well-formed files, including those with null keys, without merging."""
    malformed_files = validate_delivery(archive, run, lines).filter(
        col("verdict") == csv_files.MALFORMED
    )

    def load_entity(entity: Entity) -> None:
        reload_raw(
            archive,
            entity,
            csv_files.parse_records(entity, lines, malformed_files),
            run.run_date,
        )

    run_in_parallel(
        archive.spark, (partial(load_entity, entity) for entity in ENTITIES)
    )


def load_and_merge(
    archive: Archive, run: Run, entity: Entity, lines: DataFrame, refused: DataFrame
) -> None:
    """Reload the entity's raw table, excluding the ``refused`` files, and merge it into the curated table."""
    reload_raw(
        archive, entity, csv_files.parse_records(entity, lines, refused), run.run_date
    )
    merge_load(archive, entity, archive.read(entity.raw_table), run.clock)


def reload_raw(
    archive: Archive, entity: Entity, records: DataFrame, ingest_date: date
) -> None:
    """Overwrite the entity's raw table with ``records``, tagged with ``ingest_date``."""
    archive.table(entity.raw_table).overwrite(
        records.withColumn("ingest_date", lit(ingest_date))
    )


def merge_load(
    archive: Archive, entity: Entity, raw_load: DataFrame, curated_at: datetime
) -> None:
    """Clean, deduplicate and upsert a raw load. The entire load is rejected if any key is null."""
    require_keys(entity, raw_load)
    with archive.displacing_cold(entity, raw_load):
        archive.table(entity.curated_table).upsert(
            curate(entity, raw_load).withColumn("_curated_at", lit(curated_at))
        )


def log_failures(archive: Archive, run: Run, failures: DataFrame) -> None:
    """Write failures to this archive's log, replacing any from an earlier attempt of the same run."""
    _overwrite_run_rows(archive, run, DQ_FAILURES, failures)


def _overwrite_run_rows(
    archive: Archive, run: Run, spec: TableSpec, rows: DataFrame
) -> None:
    """Overwrite the run's rows, scanning the table only if it has the marker committed by the run's first write."""
    table = archive.table(spec)
    stamped_rows = run.stamp(rows, "checked_at")
    if run.run_id in table.marks():
        table.replace_where(col("run_id") == run.run_id, stamped_rows)
    else:
        table.append(stamped_rows, {run.run_id: 1})


def _require_every_entity(validation_results: DataFrame) -> None:
    count_rows = validation_results.groupBy("table_name", "verdict").count().collect()
    file_counts = {(name, status): count for name, status, count in count_rows}
    if rejected_count := sum(
        count
        for (_, status), count in file_counts.items()
        if status != csv_files.ACCEPTED
    ):
        logger.warning(
            "%d files are refused; see the tables %s and %s",
            rejected_count,
            FILE_VALIDATION_RESULTS.name,
            BAD_LINES.name,
        )
    if missing_entities := [
        entity.name
        for entity in ENTITIES
        if (entity.name, csv_files.ACCEPTED) not in file_counts
    ]:
        raise MissingInputError(
            f"the delivery has no acceptable file for {', '.join(missing_entities)}"
        )
