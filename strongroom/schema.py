"""The archive's data model: the six source entities and the operational tables.

All schemas are declared here, never inferred from data. These declarations drive loading, cleaning,
merging and the mandatory-field rule, so those also work with custom entities.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, to_date

from strongroom.functions import cleaning
from strongroom.functions.money import MONEY
from strongroom.functions.periods import month_of


@dataclass(frozen=True)
class Partitioning:
    """A partition ``column`` that ``derive`` computes from the date or timestamp column ``source``."""

    source: str
    column: str
    data_type: str
    derive: Callable[[Column], Column]


def partition_by_day(source: str, column: str | None = None) -> Partitioning:
    """Partition by day. A date column is used directly; a timestamp needs a separate ``column`` name."""
    return Partitioning(source, column or source, "date", to_date)


def partition_by_month(source: str) -> Partitioning:
    """Partition by month. Used for business dates, which would create too many daily partitions."""
    return Partitioning(source, f"{source}_month", "string", month_of)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition: its schema, optional primary key and storage layout."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    clustering: tuple[str, ...] = ()
    zone: str = "ops"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def string_columns(*names: str) -> dict[str, str]:
    """Declare string columns."""
    return dict.fromkeys(names, "string")


@dataclass(frozen=True)
class FieldType:
    """A source column's target data type and the function that parses it."""

    data_type: str
    read: Callable[[Column], Column]


TEXT = FieldType("string", lambda column: column)
TRIMMED = FieldType("string", cleaning.trimmed)
CODE = FieldType("string", cleaning.as_code)
DATE = FieldType("date", cleaning.as_date)
TIMESTAMP = FieldType("timestamp", cleaning.as_time)
INTEGER = FieldType("bigint", cleaning.as_integer)
AMOUNT = FieldType(MONEY, cleaning.as_amount)


@dataclass(frozen=True, eq=False)
class Entity:
    """A business entity. ``fields`` are in source file order, and the first is the primary key.

    When a load is deduplicated by key, the ``recency`` columns take priority in choosing the row to keep.
    """

    name: str
    fields: Mapping[str, FieldType]
    mandatory: tuple[str, ...]
    clustering: tuple[str, ...]
    partitioning: Partitioning | None = None
    recency: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def amount_column(self) -> str:
        return next(
            name for name, field_type in self.fields.items() if field_type is AMOUNT
        )

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column after cleaning."""
        return {name: field_type.data_type for name, field_type in self.fields.items()}

    @property
    def raw_types(self) -> dict[str, str]:
        """The raw schema: source columns as strings, plus the ingest date."""
        return {**string_columns(*self.columns), "ingest_date": "date"}

    @property
    def raw_table(self) -> TableSpec:
        """The table of raw rows, each with its source file path and line number."""
        columns = {**self.raw_types, "path": "string", "line_no": "bigint"}
        return TableSpec(
            self.name, columns, partitioning=partition_by_day("ingest_date"), zone="raw"
        )

    @property
    def curated_table(self) -> TableSpec:
        """The table holding the current, typed version of every record."""
        columns = {**self.types, "_curated_at": "timestamp"}
        return TableSpec(
            self.name,
            columns,
            (self.key,),
            self.partitioning,
            self.clustering,
            "curated",
        )

    @property
    def cold_table(self) -> TableSpec:
        """The table of curated records that have aged out of the active table."""
        return replace(self.curated_table, zone="cold")

    @property
    def tiers(self) -> dict[str, TableSpec]:
        return {"ACTIVE": self.curated_table, "COLD": self.cold_table}

    def label(self) -> Column:
        """Return the entity name as a literal ``table_name`` column, for cross-entity reports."""
        return lit(self.name).alias("table_name")


# Returns the DataFrame for an entity, for example ``Archive.records`` or ``Snapshot.raw``.
EntityReader = Callable[[Entity], DataFrame]

# Source entities: columns in file order, mandatory fields and table layouts.
CUSTOMERS = Entity(
    "customers",
    {
        "customer_id": TEXT,
        "customer_name": TEXT,
        "email": TRIMMED,
        "phone": TEXT,
        "created_date": DATE,
        "country": CODE,
    },
    mandatory=("customer_id", "customer_name"),
    clustering=("customer_id",),
)
ORDERS = Entity(
    "orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_date": DATE,
        "order_status": CODE,
        "order_total": AMOUNT,
        "source_updated_at": TIMESTAMP,
    },
    mandatory=("order_id", "customer_id", "order_date", "order_status"),
    clustering=("customer_id", "order_status"),
    partitioning=partition_by_month("order_date"),
    recency=("source_updated_at",),
)
ORDER_ITEMS = Entity(
    "order_items",
    {
        "order_item_id": TEXT,
        "order_id": TEXT,
        "product_id": TEXT,
        "product_name": TEXT,
        "quantity": INTEGER,
        "unit_price": AMOUNT,
    },
    mandatory=("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    clustering=("order_id", "product_id"),
)
PAYMENTS = Entity(
    "payments",
    {
        "payment_id": TEXT,
        "order_id": TEXT,
        "payment_date": DATE,
        "payment_method": CODE,
        "amount": AMOUNT,
        "payment_status": CODE,
    },
    mandatory=("payment_id", "order_id", "amount"),
    clustering=("order_id",),
    partitioning=partition_by_month("payment_date"),
)
RETURNS = Entity(
    "returns",
    {
        "return_id": TEXT,
        "order_id": TEXT,
        "return_date": DATE,
        "reason": TEXT,
        "refund_amount": AMOUNT,
    },
    mandatory=("return_id", "order_id"),
    clustering=("order_id",),
    partitioning=partition_by_month("return_date"),
)
PDF_MANIFEST = Entity(
    "pdf_manifest",
    {"file_name": TEXT, "order_id": TEXT, "document_type": CODE, "created_date": DATE},
    mandatory=("file_name", "order_id"),
    clustering=("order_id",),
)

ENTITIES = (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, RETURNS, PDF_MANIFEST)
ORDER_DETAILS = (ORDER_ITEMS, PAYMENTS, RETURNS)

# Operational tables: schemas and layouts.
AUDIT_LOG = TableSpec(
    "audit_log",
    {
        **string_columns("run_id", "job_id", "task_id", "status"),
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "execution_date": "date",
    },
    partitioning=partition_by_day("execution_date"),
)
DQ_FAILURES = TableSpec(
    "dq_failures",
    {
        **string_columns("table_name", "rule_name", "record_id", "reason", "run_id"),
        "checked_at": "timestamp",
    },
    partitioning=partition_by_day("checked_at", "checked_day"),
)
PDF_INDEX = TableSpec(
    "pdf_index",
    {
        **string_columns("file_name", "order_id", "archive_path", "document_type"),
        **string_columns(
            "filename_order_date", "content_order_date", "status", "run_id"
        ),
        "processed_at": "timestamp",
    },
    partitioning=partition_by_day("processed_at", "processed_day"),
    clustering=("order_id", "status"),
)
DQ_SUMMARY = TableSpec(
    "dq_summary_weekly",
    {
        "week_ending": "date",
        **string_columns("table_name", "rule_name"),
        "failure_count": "bigint",
    },
    key=("week_ending", "table_name", "rule_name"),
    partitioning=partition_by_day("week_ending"),
)

LOG_TABLES = (AUDIT_LOG, DQ_FAILURES, PDF_INDEX)
CORE_TABLES = (*(entity.curated_table for entity in ENTITIES), *LOG_TABLES, DQ_SUMMARY)

# Document statuses in the PDF index. FAILED also applies to runs and steps.
VALID = "VALID"
INVALID = "INVALID"
ORPHAN = "ORPHAN"
FAILED = "FAILED"
SUCCESS = "SUCCESS"
NO_OP = "NO_OP"
UPSTREAM_FAILED = "UPSTREAM_FAILED"
