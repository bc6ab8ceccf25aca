"""Read a snapshot of an archive's loads, logs, folders and requests, each exported as a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strongroom.operators.curate import curate
from strongroom.schema import ENTITIES, LOG_TABLES, Entity, to_ddl, string_columns
from strongroom.session import configure
from strongroom.sources.delivery import FILE_STREAM_OPTIONS, LINES_SCHEMA

OBJECTS_SCHEMA = {
    "path": "string",
    "size_bytes": "bigint",
    "uploaded_at": "timestamp",
    "content": "binary",
}
REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    **string_columns("order_id", "customer_id"),
    "date_from": "date",
    "date_to": "date",
}
SNAPSHOT_TABLES = {
    **{f"raw_{entity.name}": entity.raw_types for entity in ENTITIES},
    **{log.name: log.columns for log in LOG_TABLES},
    "landing_csv_lines": LINES_SCHEMA,
    "landing_objects": OBJECTS_SCHEMA,
    "stored_objects": {
        "path": "string",
        "size_bytes": "bigint",
        "stored_at": "timestamp",
        "content": "binary",
    },
    "retrieval_requests": REQUESTS_SCHEMA,
    "erasure_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "customer_id": "string",
    },
}


class Snapshot:
    """Reads ``<folder>/<table>.parquet`` (a file or a directory) with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(SNAPSHOT_TABLES[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that also picks up files added later."""
        reader = self.spark.readStream.schema(to_ddl(SNAPSHOT_TABLES[name]))
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return reader.options(**FILE_STREAM_OPTIONS).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    def raw(self, entity: Entity) -> DataFrame:
        """Return the entity's raw rows from all loads."""
        return self.table(f"raw_{entity.name}")

    def newest_load(self, entity: Entity) -> DataFrame:
        raw_df = self.raw(entity)
        return raw_df.filter(
            col("ingest_date") == raw_df.select(F.max("ingest_date")).scalar()
        )

    def earlier_loads(self, entity: Entity) -> DataFrame:
        raw_df = self.raw(entity)
        return raw_df.filter(
            col("ingest_date") < raw_df.select(F.max("ingest_date")).scalar()
        )

    def records(self, entity: Entity) -> DataFrame:
        """Return the entity's curated records, each with the ``ingest_date`` of its load."""
        return curate(entity, self.raw(entity))

    def earlier_records(self, entity: Entity) -> DataFrame:
        """Return the curated records as they were before the entity's latest load."""
        return curate(entity, self.earlier_loads(entity))
