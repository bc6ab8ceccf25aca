"""Pack small documents into monthly bundle files to reduce per-object storage costs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from strongroom.errors import SettingsError
from strongroom.functions import invoices
from strongroom.functions.periods import UNKNOWN_PERIOD
from strongroom.operators.index import stored_documents
from strongroom.operators.joins import skew_safe_join, union_all
from strongroom.operators.ordered import with_running_total
from strongroom.operators.retrieval import get_requested_documents
from strongroom.plans.stored_files import RESTORE_DIR
from strongroom.schema import ORDERS, PDF_INDEX, TableSpec, string_columns
from strongroom.session import checkpoint
from strongroom.sources.archive import Archive
from strongroom.sources.files import (
    FINGERPRINT_SCHEMA,
    filter_existing_files,
    fingerprint,
    for_each_file,
    require_success,
    repartition_across_cores,
)

BUNDLES_DIR = "bundles"
BUNDLE_BYTES = 65_536
BUNDLE_INDEX = TableSpec(
    "bundle_index",
    {
        **string_columns("path", "period", "bundle", "sha256"),
        "byte_count": "bigint",
        "byte_offset": "bigint",
    },
    key=("path",),
    clustering=("path",),
)


def assign_bundles(documents_df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each ``path`` a ``slot`` (its bundle ID within the ``period``) and a ``byte_offset``.

    A file larger than half of ``max_bytes`` gets its own bundle. The rest are bucketed by cumulative start
    offset, using a stride that leaves room for the largest of them in the period. This needs only a
    running total, so a month is packed in parallel, and bundles are over half full on average.
    """
    is_small = col("byte_count") * 2 <= max_bytes
    small_files_df = documents_df.filter(is_small)
    strides_df = small_files_df.groupBy("period").agg(
        (max_bytes + 1 - F.max("byte_count")).alias("stride")
    )
    offsets_df = skew_safe_join(
        with_running_total(
            small_files_df, ["period"], ["path"], "byte_count", "ends_at"
        ),
        strides_df,
        "period",
    )
    assigned_df = union_all(
        [
            offsets_df.select(
                *documents_df.columns,
                expr("(ends_at - byte_count) div stride").cast("string").alias("slot"),
            ),
            documents_df.filter(~is_small).withColumn("slot", concat(lit("/"), "path")),
        ]
    )
    bundle_window = Window.partitionBy("period", "slot").orderBy("path")
    return assigned_df.withColumn(
        "byte_offset", F.sum("byte_count").over(bundle_window) - col("byte_count")
    )


def pack_documents(
    archive: Archive, listing_df: DataFrame, max_bytes: int = BUNDLE_BYTES
) -> None:
    """Copy the files in ``listing_df`` into bundles and upsert their locations and checksums into ``bundle_index``.

    The task that writes a bundle also reads its files, so file contents are never shuffled. Source files are kept.
    Empty files are indexed without a bundle.
    """
    if max_bytes < 1:
        raise SettingsError("a bundle must have room for at least one byte")
    folder = archive.folder

    def write_bundle(period: str, members: list[dict]) -> tuple[str, list[str]]:
        contents = [folder.read(member["path"]) for member in members]
        if [len(content) for content in contents] != [
            member["byte_count"] for member in members
        ]:
            raise OSError(
                f"a file next to {members[0]['path']} has changed since it was listed"
            )
        # The file name is content-addressed, so task retries are idempotent.
        digest = hashlib.sha256(
            b"".join([repr(members).encode(), *contents])
        ).hexdigest()
        bundle_path = f"{BUNDLES_DIR}/{period}/{digest[:32]}.bin"
        folder.write(bundle_path, contents)
        return bundle_path, [
            hashlib.sha256(content).hexdigest() for content in contents
        ]

    month = invoices.name_date(invoices.file_name(col("path"))).substr(1, 6)
    period = coalesce(month, lit(UNKNOWN_PERIOD)).alias("period")
    size = col("byte_count")
    documents_df = checkpoint(
        listing_df.select("path", period, col("size_bytes").alias("byte_count"))
    )
    members = sort_array(
        collect_list(struct("byte_offset", "path", "byte_count"))
    ).alias("members")
    bundles_df = (
        assign_bundles(documents_df.filter(size > 0), max_bytes)
        .groupBy("period", "slot")
        .agg(members)
    )
    repartitioned_df = repartition_across_cores(bundles_df, "period", "slot")
    result_schema = {"bundle": "string", "sha256": "array<string>"}
    results_df = checkpoint(
        for_each_file(
            repartitioned_df, folder, ["period", "members"], result_schema, write_bundle
        )
    )
    require_success(results_df)
    bundled_df = results_df.select(
        "period", "bundle", inline(arrays_zip("members", "sha256"))
    ).select("*", "members.*")
    empty_files_df = documents_df.filter(size == 0).withColumns(
        {"byte_offset": lit(0), "sha256": sha2(lit(""), 256)}
    )
    archive.table(BUNDLE_INDEX).upsert(union_all([bundled_df, empty_files_df]))


def pack_stored_documents(archive: Archive, max_bytes: int = BUNDLE_BYTES) -> None:
    """Pack valid documents that are not yet bundled, reading them from their indexed paths."""
    paths_df = (
        stored_documents(archive.read(PDF_INDEX))
        .select(col("archive_path").alias("path"))
        .dropna()
        .distinct()
    )
    unbundled_df = paths_df.join(archive.read(BUNDLE_INDEX), "path", "left_anti")
    pack_documents(
        archive, filter_existing_files(unbundled_df, archive.folder), max_bytes
    )


def restore_from_bundles(archive: Archive, requests_df: DataFrame) -> DataFrame:
    """Restore the requested orders' documents to ``restore/<order id>/<file name>`` using only the bundles.

    Only each document's byte range is read. Its ``state`` is RESTORED, with the new file's fingerprint;
    MISSING if it was never bundled; or FAILED, with an ``error``, on a read error, write error or
    checksum mismatch. Failures are isolated per document.
    """
    folder = archive.folder

    def restore_document(
        path: str,
        bundle_path: str | None,
        offset: int,
        length: int,
        expected_sha256: str | None,
    ) -> tuple:
        if expected_sha256 is None:
            return None, None
        content = folder.read(bundle_path, offset, length) if length else b""
        if fingerprint(content) == (length, expected_sha256):
            folder.write(path, content)
            if folder.sha256(path) == expected_sha256:
                return length, expected_sha256
        raise OSError(f"{path} from {bundle_path} does not have its recorded checksum")

    documents_df = get_requested_documents(
        requests_df, archive.records(ORDERS), archive.read(PDF_INDEX)
    )
    column_mapping = {
        "path": "archive_path",
        "byte_count": "length",
        "sha256": "recorded",
    }
    locations_df = skew_safe_join(
        documents_df,
        archive.read(BUNDLE_INDEX).withColumnsRenamed(column_mapping),
        "archive_path",
    )
    locations_df = repartition_across_cores(
        locations_df.withColumn(
            "path", concat_ws("/", lit(RESTORE_DIR), "order_id", "file_name")
        ),
        "path",
    )
    results_df = for_each_file(
        locations_df,
        folder,
        ["path", "bundle", "byte_offset", "length", "recorded"],
        FINGERPRINT_SCHEMA,
        restore_document,
    )
    is_restored = col("sha256").isNotNull()
    state = (
        when(is_restored, "RESTORED")
        .when(col("recorded").isNull(), "MISSING")
        .otherwise("FAILED")
    )
    result_columns = (
        state.alias("state"),
        when(is_restored, col("path")).alias("restore_path"),
        *FINGERPRINT_SCHEMA,
        "error",
    )
    return checkpoint(results_df).select(
        "file_name", "order_id", "requests", *result_columns
    )


def read_bundled_documents(archive: Archive, locations_df: DataFrame) -> DataFrame:
    """Read the byte range of each ``bundle_index`` row, adding the document's ``content`` or an ``error``."""
    folder = archive.folder
    range_columns = ["bundle", "byte_offset", "byte_count"]
    return for_each_file(
        repartition_across_cores(locations_df, "bundle"),
        folder,
        range_columns,
        {"content": "binary"},
        lambda *args: (folder.read(*args),),
    )
