"""Scheduler-agnostic entry point for the weekly pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays, posexplode

from strongroom.operators.audit_log import RETENTION_DAYS, retention_cutoff
from strongroom.operators.joins import union_all
from strongroom.plans.housekeeping import keep_house
from strongroom.plans.pdf_archival import archive_documents
from strongroom.plans.structured_load import load_delivery
from strongroom.run import Run
from strongroom.schema import CORE_TABLES, DQ_FAILURES, DQ_SUMMARY, PDF_INDEX, TableSpec
from strongroom.sources.archive import Archive

_SUMMARY_LABEL_COLUMNS = {
    PDF_INDEX: "status",
    DQ_FAILURES: "rule_name",
    DQ_SUMMARY: "rule_name",
}


def run_week(
    archive: Archive,
    run: Run,
    retention_days: int = RETENTION_DAYS,
    inventory: DataFrame | None = None,
) -> None:
    """Load the delivery, archive the documents and run housekeeping.

    A failed load aborts the pipeline, since documents would be validated against stale orders.
    Housekeeping runs even if archival fails, and the archival error is raised afterwards.
    """
    retention_cutoff(run.clock, retention_days)
    load_delivery(archive, run)
    try:
        archive_documents(archive, run, inventory)
    finally:
        keep_house(archive, run, retention_days)


def census(archive: Archive) -> DataFrame:
    """Count rows per core table, by status or rule where applicable. For the summary table, sum its failure counts."""

    def get_weighted_rows(spec: TableSpec) -> DataFrame:
        label = (
            col(_SUMMARY_LABEL_COLUMNS[spec])
            if spec in _SUMMARY_LABEL_COLUMNS
            else lit("all")
        )
        weight = col("failure_count") if spec is DQ_SUMMARY else lit(1)
        return (
            archive.read(spec)
            .select(lit(spec.name), label, weight)
            .toDF("table_name", "label", "weight")
        )

    return (
        union_all(map(get_weighted_rows, CORE_TABLES))
        .groupBy("table_name", "label")
        .agg(F.sum("weight").alias("total"))
    )


def describe_tables(archive: Archive) -> DataFrame:
    """List each core table's columns as read from storage, with their position, data type and the table's row count."""

    def describe_table(spec: TableSpec) -> DataFrame:
        df = archive.read(spec)
        names, types = (lit(list(values)) for values in zip(*df.dtypes))
        return df.agg(count("*").alias("row_count")).withColumns(
            {"table_name": lit(spec.name), "types": map_from_arrays(names, types)}
        )

    tables = union_all(map(describe_table, CORE_TABLES))
    columns = tables.select(
        "*", posexplode("types").alias("place", "column_name", "data_type")
    )
    column_no = (col("place") + 1).cast("bigint").alias("column_no")
    return columns.select(
        "table_name", "column_name", column_no, "data_type", "row_count"
    )
