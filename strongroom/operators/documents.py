"""Identify, parse, validate and route landed documents.

Binary content is reduced to text or a checksum in the stage that reads it, so it is never shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    sha2,
    size,
    struct,
    when,
)

from strongroom.functions import invoices
from strongroom.functions.cleaning import as_amount, as_date
from strongroom.functions.money import amounts_differ
from strongroom.functions.pdf_text import PAGE_COLUMNS, PageReader, examine, first_page
from strongroom.operators.components import connected_components
from strongroom.operators.index import stored_documents, get_valid_file_names
from strongroom.operators.joins import skew_safe_join, union_all
from strongroom.run import Run
from strongroom.schema import FAILED, INVALID, NO_OP, ORPHAN, PDF_INDEX, VALID, to_ddl
from strongroom.session import checkpoint

READY = "READY"


def landed_pdfs(objects: DataFrame) -> DataFrame:
    """Filter to PDFs in the landing folder and add ``file_name``."""
    path = col("path")
    landed = objects.filter(invoices.is_landed(path) & invoices.is_pdf(path))
    return landed.withColumn("file_name", invoices.file_name(path))


def filter_stored_pdfs(objects: DataFrame) -> DataFrame:
    """Filter to PDFs in the archive and quarantine folders and add ``file_name``."""
    path = col("path")
    stored = objects.filter(invoices.is_stored(path) & invoices.is_pdf(path))
    return stored.withColumn("file_name", invoices.file_name(path))


def filter_unarchived(files: DataFrame, index: DataFrame) -> DataFrame:
    """Keep files whose name was never indexed as VALID, so files with any other status are retried."""
    return skew_safe_join(files, get_valid_file_names(index), "file_name", "left_anti")


def new_files(files: DataFrame, index: DataFrame) -> DataFrame:
    """Return the unarchived files to process, deduplicated by name and keeping the smallest path."""
    other_columns = [
        name for name in files.columns if name not in ("file_name", "path")
    ]
    deduplicated = files.groupBy("file_name").agg(
        F.min(struct("path", *other_columns)).alias("first")
    )
    return deduplicated.select("file_name", "first.*").join(
        get_valid_file_names(index), "file_name", "left_anti"
    )


def read_first_pages(objects: DataFrame, reader: PageReader = first_page) -> DataFrame:
    """Replace ``content`` with ``fetched``, ``page_count``, ``page_text``, ``parse_error`` and ``parse_detail``."""

    def parse_batch(contents: pa.Array) -> pa.Array:
        fields = {
            name: pa.int64() if dtype == "bigint" else pa.string()
            for name, dtype in PAGE_COLUMNS.items()
        }
        return pa.array(
            [examine(content.as_py(), reader) for content in contents],
            pa.struct(fields),
        )

    # Marked nondeterministic only to stop Spark from inlining the UDF into filters and parsing twice.
    page = arrow_udf(parse_batch, to_ddl(PAGE_COLUMNS)).asNondeterministic()("content")
    parsed = objects.withColumns({"fetched": col("content").isNotNull(), "page": page})
    return parsed.select("*", "page.*").drop("content", "page")


def content_order_id() -> Column:
    """Extract the order id from ``page_text``."""
    return invoices.extract_word_after(invoices.ORDER_ID_LABEL, col("page_text"))


def drop_page_text(pages: DataFrame) -> DataFrame:
    """Replace ``page_text``, if present, with ``content_order_id`` to avoid shuffling the full text."""
    if "page_text" not in pages.columns:
        return pages
    return pages.withColumn("content_order_id", content_order_id()).drop("page_text")


def with_manifest_order(
    files: DataFrame, manifest: DataFrame, distinct_names: bool = False
) -> DataFrame:
    """Add ``manifest_order_id`` by looking up each file name in the manifest.

    With ``distinct_names`` the join key cannot be skewed, so a plain join reuses any existing partitioning.
    """
    lookup = manifest.select("file_name", col("order_id").alias("manifest_order_id"))
    return (
        files.join(lookup, "file_name", "left")
        if distinct_names
        else skew_safe_join(files, lookup, "file_name")
    )


def with_order_exists(files: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``order_exists``, which is true if ``manifest_order_id`` matches an order."""
    order_ids = orders.select(
        col("order_id").alias("manifest_order_id"), lit(True).alias("order_exists")
    )
    return skew_safe_join(files, order_ids, "manifest_order_id").fillna(
        {"order_exists": False}
    )


def classify(
    pages: DataFrame,
    manifest: DataFrame,
    orders: DataFrame,
    distinct_names: bool = False,
) -> DataFrame:
    """Classify files using ``file_name``, ``fetched`` and ``page_text``.

    Adds ``status`` and its ``cause``, plus the ``order_id`` and ``filename_order_date`` to index.
    The content check is skipped if the page is unreadable or contains no order id.
    """
    file_name = col("file_name")
    fetched = col("fetched")
    manifest_order_id = col("manifest_order_id")
    files = drop_page_text(pages)
    cause = (
        when(~fetched, "FETCH_ERROR")
        .when(manifest_order_id.isNull(), "NO_MANIFEST")
        .when(~col("order_exists"), "NO_ORDER")
        .when(
            ~invoices.name_order_id(file_name).eqNullSafe(manifest_order_id),
            "NAME_MISMATCH",
        )
        .when(col("content_order_id") != manifest_order_id, "CONTENT_MISMATCH")
        .otherwise("OK")
    )
    status = (
        when(col("cause") == "OK", VALID)
        .when(col("cause") == "NO_ORDER", ORPHAN)
        .otherwise(INVALID)
    )
    classified = with_order_exists(
        with_manifest_order(files, manifest, distinct_names), orders
    ).withColumn("cause", cause)
    return classified.withColumns(
        {
            "status": status,
            "order_id": when(
                fetched, invoices.filed_order_id(manifest_order_id, file_name)
            ),
            "filename_order_date": when(fetched, invoices.name_date(file_name)),
        }
    )


def classify_new(
    pages: DataFrame, index: DataFrame, manifest: DataFrame, orders: DataFrame
) -> DataFrame:
    """Classify the landed ``pages`` that ``new_files`` selects for processing."""
    return classify(
        new_files(drop_page_text(pages), index), manifest, orders, distinct_names=True
    )


def find_read_errors(
    landing: DataFrame,
    storage: DataFrame,
    index: DataFrame,
    manifest: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Return landed or stored PDFs with no first-page text, with the error and whether they still pass as valid."""
    pdfs = union_all([landed_pdfs(landing), filter_stored_pdfs(storage)]).select(
        "path", "file_name", "content"
    )
    is_landed = invoices.is_landed(col("path"))
    has_parse_error = col("parse_error").isNotNull()
    pages = checkpoint(
        drop_page_text(read_first_pages(pdfs)).filter(is_landed | has_parse_error)
    )
    valid_landed = classify_new(
        pages.filter(is_landed), index, manifest, orders
    ).filter(col("status") == VALID)
    valid_stored = (
        stored_documents(index)
        .select(col("archive_path").alias("path"))
        .filter(~is_landed)
    )
    valid_paths = (
        valid_landed.select("path")
        .union(valid_stored)
        .distinct()
        .withColumn("valid", lit(True))
    )
    is_valid = col("valid").isNotNull().alias("passes_as_valid")
    detail = col("parse_detail").alias("detail")
    return (
        pages.filter(has_parse_error)
        .join(valid_paths, "path", "left")
        .select("path", "parse_error", is_valid, detail)
    )


def route(classified: DataFrame) -> DataFrame:
    """Add ``destination``: the archive if VALID, otherwise quarantine, or null if the fetch failed."""
    file_name = col("file_name")
    destination = when(col("status") == VALID, invoices.archive_path(file_name))
    return classified.withColumn(
        "destination",
        destination.when(col("fetched"), invoices.quarantine_path(file_name)),
    )


def indexed_status() -> Column:
    """Return the status to index after a move: FAILED if the file has an ``error`` or no ``destination``."""
    return when(
        col("error").isNull() & col("destination").isNotNull(), col("status")
    ).otherwise(FAILED)


def index_rows(moved_files: DataFrame, run: Run) -> DataFrame:
    """Build index rows for routed files. FAILED files get a null ``archive_path``."""
    index_columns = {
        "archive_path": when(indexed_status() != FAILED, col("destination")),
        "status": indexed_status(),
        "document_type": lit("INVOICE"),
        "content_order_date": lit(None).cast("string"),
    }
    return run.stamp(moved_files.withColumns(index_columns), "processed_at").select(
        *PDF_INDEX.columns
    )


def count_inputs(
    objects: DataFrame, manifest: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row with the three input counts and an ``outcome`` naming the first empty input, or READY."""
    return _combine_counts(_count_each_input(objects, manifest, orders)).withColumn(
        "outcome", _missing_input_outcome().otherwise(READY)
    )


def compute_run_counters(
    objects: DataFrame, index: DataFrame, manifest: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row of the counters a run would produce for landing ``objects``, which must include ``content``."""
    landed = landed_pdfs(objects)
    status = col("status")
    classified = classify_new(read_first_pages(landed), index, manifest, orders)
    counts = [
        *_count_each_input(objects, manifest, orders),
        landed.agg(count("*").alias("landed_pdfs")),
        get_valid_file_names(index).agg(count("*").alias("already_valid")),
        classified.agg(
            count("*").alias("new_files"),
            *(
                count_if(status == value).alias(f"{value.lower()}_files")
                for value in (VALID, INVALID, ORPHAN)
            ),
            count_if((status == VALID) & col("page_count").isNull()).alias(
                "unreadable_valid"
            ),
        ),
    ]
    outcome = (
        _missing_input_outcome().when(col("new_files") == 0, NO_OP).otherwise(READY)
    )
    return _combine_counts(counts).withColumn("outcome", outcome)


def compare_with_orders(pages: DataFrame, orders: DataFrame) -> DataFrame:
    """For each page with an order id, compare the extracted date and total with the order record."""
    text = col("page_text")
    extracted = pages.select(
        "path",
        content_order_id().alias("content_order_id"),
        invoices.extract_word_after(invoices.ORDER_DATE_LABEL, text).alias("date"),
        invoices.extract_word_after(invoices.TOTAL_LABEL, text).alias("total"),
    ).filter(col("content_order_id").isNotNull())
    parsed = extracted.withColumns(
        {"date": as_date(col("date")), "total": as_amount(col("total"))}
    )
    return skew_safe_join(
        parsed,
        orders.withColumn("content_order_id", col("order_id")),
        "content_order_id",
    ).select(
        "path",
        "content_order_id",
        col("date").alias("content_order_date"),
        col("total").alias("content_total"),
        col("order_id").isNotNull().alias("order_found"),
        (col("date") == col("order_date")).alias("date_matches"),
        (~amounts_differ(col("total"), col("order_total"))).alias("total_matches"),
    )


def compute_checksums(objects: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each non-null ``content``, with the number of ``copies`` and smallest path per checksum."""
    fetched_objects = objects.filter(col("content").isNotNull())
    byte_count = length("content").cast("bigint").alias("byte_count")
    checksums = checkpoint(
        fetched_objects.select("path", sha2("content", 256).alias("sha256"), byte_count)
    )
    groups = checksums.groupBy("sha256").agg(
        count("*").alias("copies"), F.min("path").alias("first_path")
    )
    return skew_safe_join(checksums, groups, "sha256").select(
        "path", "sha256", "byte_count", "copies", "first_path"
    )


def find_misfiled_groups(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find groups of files linked by shared order ids where at least one file has conflicting ids.

    Graph nodes are order ids, and only files with conflicting ids add edges. This keeps the graph
    small, and an order referenced by many files is still a single node.
    """
    referenced_ids = array(
        invoices.name_order_id(col("file_name")),
        "manifest_order_id",
        "content_order_id",
    )
    distinct_ids = array_distinct(
        F.filter(referenced_ids, lambda order_id: order_id != "")
    )
    file_orders = with_manifest_order(
        pages.select("path", "file_name", content_order_id().alias("content_order_id")),
        manifest,
    )
    files = checkpoint(
        file_orders.select("path", distinct_ids.alias("ids"))
    ).withColumns({"node": get("ids", 0), "conflicting": size("ids") > 1})
    components = connected_components(
        files.select("node", explode("ids").alias("other"))
    )
    members = checkpoint(skew_safe_join(files.drop("ids"), components, "node", "inner"))
    groups = members.groupBy("component").agg(
        F.min("path").alias("group_id"), count("*").alias("group_size")
    )
    return skew_safe_join(members, groups, "component").select(
        "path", "group_id", "group_size", "conflicting"
    )


def _count_each_input(
    objects: DataFrame, manifest: DataFrame, orders: DataFrame
) -> list[DataFrame]:
    inputs = {
        "order_rows": orders,
        "manifest_rows": manifest,
        "objects": objects.filter(invoices.is_landed(col("path"))),
    }
    return [df.agg(count("*").alias(name)) for name, df in inputs.items()]


def _missing_input_outcome() -> Column:
    return (
        when(col("order_rows") == 0, "NO_ORDERS")
        .when(col("manifest_rows") == 0, "NO_MANIFEST")
        .when(col("objects") == 0, "NO_OBJECTS")
    )


def _combine_counts(counts: list[DataFrame]) -> DataFrame:
    combined = union_all(counts)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
