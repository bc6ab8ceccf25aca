"""Identify corpus rows and apply per-row decisions while preserving their other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

ROW_KEY = "row_key struct<doc_id: bigint, digest: bigint>"

# Broadcast join threshold for decisions, measured by JSON size as an estimate of in-memory size.
_BROADCAST_BYTES = 32 << 20


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text(column: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def row_key(*extra_columns: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text or ``extra_columns``."""
    return struct(doc_id(), xxhash64(text(), *extra_columns).alias("digest")).alias(
        "row_key"
    )


def join_decisions(
    documents: DataFrame, decisions: DataFrame, how: str, join_key: Column | None = None
) -> DataFrame:
    """Join materialized ``decisions`` on ``row_key``, nesting each row in a ``document`` struct to avoid name clashes.

    The size of ``decisions`` is estimated first, so documents are shuffled only if it is too large to broadcast.
    """
    wrapped = documents.select(
        struct("*").alias("document"), row_key() if join_key is None else join_key
    )
    estimated_bytes = (
        decisions.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return wrapped.join(
        broadcast(decisions) if estimated_bytes <= _BROADCAST_BYTES else decisions,
        "row_key",
        how,
    )


def unwrap_documents(df: DataFrame, new_text_column: str | None = None) -> DataFrame:
    """Restore the original columns from the ``document`` struct created by ``join_decisions``.

    Non-null values in ``new_text_column`` replace the text, and ``n_chars`` is updated to match if present.
    """
    document = col("document")
    if new_text_column is not None:
        document = document.withField(
            "text", coalesce(new_text_column, "document.text")
        )
        document_schema = df.schema["document"].dataType
        if "n_chars" in document_schema.names:
            length = F.length(new_text_column).cast(document_schema["n_chars"].dataType)
            document = document.withField(
                "n_chars", coalesce(length, "document.n_chars")
            )
    return df.select(document.alias("document")).select("document.*")
