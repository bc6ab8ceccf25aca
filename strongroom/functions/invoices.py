"""Extract metadata from a document's path, file name and first page, and build its storage path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    substring_index,
    when,
)

# Document directories, relative to the archive root.
LANDING_DIR = "landing/pdfs"
ARCHIVE_DIR = "archive/pdfs"
QUARANTINE_DIR = "quarantine/pdfs"
STORAGE_DIRS = ("archive", "quarantine")

# Invoice file name pattern (captures the order id and date) and the labels printed on the first page.
INVOICE_NAME_PATTERN = r"(?U)\Ainvoice_(O\d+)_(\d{8})\.pdf\z"
ORDER_ID_LABEL = "Order ID:"
ORDER_DATE_LABEL = "Order Date:"
TOTAL_LABEL = "Total:"


def is_landed(path: Column) -> Column:
    """Check whether the path is under the document landing directory, at any depth."""
    return path.startswith(f"{LANDING_DIR}/")


def is_stored(path: Column) -> Column:
    """Check whether the path is under the document archive or quarantine directory."""
    return path.startswith(f"{ARCHIVE_DIR}/") | path.startswith(f"{QUARANTINE_DIR}/")


def is_pdf(path: Column) -> Column:
    """Check whether the path ends in ``.pdf`` (case-sensitive)."""
    return path.endswith(".pdf")


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def name_order_id(name: Column) -> Column:
    """Extract the order id from a file name; null unless the full name matches the invoice pattern."""
    return _extract_group(name, INVOICE_NAME_PATTERN, 1)


def name_date(name: Column) -> Column:
    """Extract the eight date digits from an invoice file name, without validating the date."""
    return _extract_group(name, INVOICE_NAME_PATTERN, 2)


def extract_word_after(label: str, page_text: Column) -> Column:
    """Extract the word after the first ``label``, including punctuation; null if there is none."""
    return _extract_group(page_text, rf"(?U)\Q{label}\E\s*(\S+)", 1)


def filed_order_id(manifest_order_id: Column, name: Column) -> Column:
    """Return the manifest's order id, falling back to the one in the file name if null or empty."""
    return when(manifest_order_id != "", manifest_order_id).otherwise(
        name_order_id(name)
    )


def archive_path(name: Column) -> Column:
    """``archive/pdfs/<yyyy>/<mm>/<order id>/<name>``; null if the name is no invoice name."""
    date_digits = name_date(name)
    path_parts = [
        lit(ARCHIVE_DIR),
        date_digits.substr(1, 4),
        date_digits.substr(5, 2),
        name_order_id(name),
    ]
    return when(name.rlike(INVOICE_NAME_PATTERN), concat_ws("/", *path_parts, name))


def quarantine_path(name: Column) -> Column:
    """``quarantine/pdfs/<name>``."""
    return concat(lit(f"{QUARANTINE_DIR}/"), name)


def _extract_group(text: Column, pattern: str, group_index: int) -> Column:
    return when(text.rlike(pattern), regexp_extract(text, pattern, group_index))
