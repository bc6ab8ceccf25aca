"""Table creation and CSV ingestion queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from strongroom.functions.periods import month_of
from strongroom.operators.joins import union_all
from strongroom.plans.structured_load import load_raw, validate_delivery
from strongroom.plans.weekly import describe_tables
from strongroom.queries.rehearsal import (
    DEFAULT_RUN,
    create_archive_from_snapshot,
    create_empty_archive,
)
from strongroom.run import Run
from strongroom.schema import AUDIT_LOG, ENTITIES, Entity
from strongroom.sources.snapshot import Snapshot


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and describe the ten tables, starting from only the audit log. Setup runs twice to check idempotency."""
    archive = create_archive_from_snapshot(Snapshot(spark, folder), logs=[AUDIT_LOG])
    archive.create_tables()
    archive.create_tables()
    return describe_tables(archive)


def partitioned_clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write partitioned, clustered curated tables and return each partition's row count and clustering key range."""
    archive = create_archive_from_snapshot(Snapshot(spark, folder), ENTITIES)

    def select_layout_keys(entity: Entity) -> DataFrame:
        period = (
            month_of(entity.partitioning.source) if entity.partitioning else lit("all")
        )
        cluster_key = col(entity.clustering[0])
        return archive.records(entity).select(
            entity.label(), period.alias("period"), cluster_key.alias("cluster")
        )

    by_partition = union_all(map(select_layout_keys, ENTITIES)).groupBy(
        "table_name", "period"
    )
    return by_partition.agg(
        count("*").alias("row_count"),
        F.min("cluster").alias("min_cluster"),
        F.max("cluster").alias("max_cluster"),
    )


def csv_file_verdicts(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check each delivered file for malformed lines, null keys and header changes, and report invalid lines."""
    return validate_delivery(
        create_empty_archive(spark),
        run,
        Snapshot(spark, folder).table("landing_csv_lines"),
    )


def csv_load_raw(spark: SparkSession, folder: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Load every well-formed file into the raw tables and return the records with positional field names."""
    archive = create_empty_archive(spark)
    load_raw(archive, run, Snapshot(spark, folder).table("landing_csv_lines"))

    def select_positional_fields(entity: Entity) -> DataFrame:
        fields = [
            col(name).alias(f"field_{position}")
            for position, name in enumerate(entity.columns, start=1)
        ]
        return archive.read(entity.raw_table).select(
            "path", "line_no", entity.label(), *fields, "ingest_date"
        )

    return union_all(map(select_positional_fields, ENTITIES))
