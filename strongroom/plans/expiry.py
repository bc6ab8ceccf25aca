"""List files eligible for deletion by an operator. The library does not delete them itself."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index, when

from strongroom.operators.joins import skew_safe_join, union_all
from strongroom.session import checkpoint_folder, measured
from strongroom.sources import files
from strongroom.sources.archive import Archive
from strongroom.sources.folder import STAGING_DIR, Folder
from strongroom.sources.table import create_empty_df

# No job is expected to go this long without writing, or without committing what it wrote.
GRACE_PERIOD = timedelta(days=7)

_REPORT_SCHEMA = {
    "location": "string",
    "kind": "string",
    "size_bytes": "bigint",
    "superseded_at": "timestamp",
}
_SESSION_FOLDER_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def expirable_files(
    archive: Archive, grace_period: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Return the ``location``, ``kind``, ``size_bytes`` and ``superseded_at`` of each unreferenced file.

    SUPERSEDED files were replaced by a later table version, but readers that started earlier may still
    need them. ABANDONED files were never committed, and SCRATCH files belong to another session. These
    two kinds could belong to a running job, so they are listed only after ``grace_period`` without a write.
    """
    is_stale = col("superseded_at") <= datetime.now(timezone.utc) - grace_period
    candidates_df = union_all(
        [
            create_empty_df(archive.spark, _REPORT_SCHEMA),
            _find_unreferenced_files(archive),
            _list_other_session_scratch_files(archive),
        ]
    )
    return candidates_df.filter((col("kind") == "SUPERSEDED") | is_stale).select(
        *_REPORT_SCHEMA
    )


def _find_unreferenced_files(archive: Archive) -> DataFrame:
    tables_by_path = {
        f"{table.spec.zone}/{table.spec.name}": table for table in archive.tables()
    }
    # List files before reading table versions, so a file committed in between is treated as in use.
    listing_df = _list_files_with_metadata(
        archive,
        archive.folder,
        [STAGING_DIR, *(f"{table_path}/data" for table_path in tables_by_path)],
    )
    history_df = union_all(
        [
            create_empty_df(
                archive.spark, {"path": "string", "superseded_at": "timestamp"}
            ),
            *(
                table.file_history().withColumn(
                    "path", concat(lit(f"{table_path}/"), "path")
                )
                for table_path, table in tables_by_path.items()
            ),
        ]
    )
    joined_df = listing_df.join(
        history_df.withColumn("committed", lit(True)), "path", "left"
    )
    unreferenced_df = joined_df.filter(
        col("committed").isNull() | col("superseded_at").isNotNull()
    )
    kind = when(col("committed"), "SUPERSEDED").otherwise("ABANDONED")
    return unreferenced_df.withColumns(
        {"kind": kind, "superseded_at": coalesce("superseded_at", "modified_at")}
    ).filter(col("path").endswith(".parquet") | col("path").startswith(STAGING_DIR))


def _list_other_session_scratch_files(archive: Archive) -> DataFrame:
    """List files in other sessions' checkpoint subdirectories, using each session's last write as ``superseded_at``."""
    checkpoint_root, _, current_session = checkpoint_folder(archive.spark).rpartition(
        "/"
    )
    folder = files.resolve_shared_folder(archive.spark, checkpoint_root)
    other_sessions = [
        name
        for name, _ in folder.entries()
        if _SESSION_FOLDER_PATTERN.fullmatch(name) and name != current_session
    ]
    if not other_sessions:
        return create_empty_df(archive.spark, _REPORT_SCHEMA)
    scratch_df = _list_files_with_metadata(archive, folder, other_sessions).withColumn(
        "session", substring_index("path", "/", 1)
    )
    last_writes_df = scratch_df.groupBy("session").agg(
        F.max("modified_at").alias("superseded_at")
    )
    return skew_safe_join(scratch_df, last_writes_df, "session").withColumn(
        "kind", lit("SCRATCH")
    )


def _list_files_with_metadata(
    archive: Archive, folder: Folder, root_dirs: list[str]
) -> DataFrame:
    listing_df = files.filter_existing_files(
        files.list_files(archive.spark, folder, root_dirs).select("path"), folder
    )
    return measured(
        listing_df.withColumn("location", concat(lit(f"{folder.uri}/"), "path"))
    )
