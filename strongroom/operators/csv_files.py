"""Validate and parse the numbered lines of a CSV delivery.

Files under ``landing/csv/<entity>/`` belong to that entity, and fields map to columns by position.
Line 1 is always treated as the header, and empty lines are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, get, lit, when

from strongroom.functions import csv_fields
from strongroom.operators.joins import skew_safe_join
from strongroom.schema import ENTITIES, Entity
from strongroom.sources.delivery import CSV_LANDING

ACCEPTED = "ACCEPTED"
MALFORMED = "MALFORMED"
NULL_KEY = "NULL_KEY"


def validate_lines(
    lines: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return the entities' lines with their ``table_name`` and ``fault`` (MALFORMED, NULL_KEY or null)."""

    def dispatch_by_entity(build_expr: Callable[[Entity], Column]) -> Column:
        return coalesce(
            *(when(_belongs_to(entity), build_expr(entity)) for entity in entities)
        )

    line = col("line")
    is_well_formed = dispatch_by_entity(
        lambda entity: csv_fields.is_well_formed(line, len(entity.columns))
    )
    error_code = when(~is_well_formed, MALFORMED).when(
        csv_fields.is_first_field_null(line), NULL_KEY
    )
    matches_header = dispatch_by_entity(
        lambda entity: csv_fields.is_header(line, entity.columns)
    )
    validated_lines = lines.withColumns(
        {
            "table_name": dispatch_by_entity(lambda entity: lit(entity.name)),
            "fault": when(_is_record(), error_code),
            "is_declared_header": (col("line_no") == 1) & matches_header,
        }
    )
    return validated_lines.filter(col("table_name").isNotNull())


def filter_to_rejected_files(
    lines: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the lines of files that are not ACCEPTED. Cache them, or Spark revalidates all lines before the join."""
    return skew_safe_join(
        lines,
        validation_results.filter(col("verdict") != ACCEPTED).select("path"),
        "path",
        "left_semi",
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cause their file to be rejected."""
    return (
        validate_lines(lines)
        .filter(col("fault").isNotNull())
        .select("path", "line_no", "table_name", "fault", "line")
    )


def file_verdicts(validated_lines: DataFrame) -> DataFrame:
    """Return each file's validation result and counts. A header mismatch is reported but does not reject the file."""
    error_code = col("fault")
    file_stats = validated_lines.groupBy("path", "table_name").agg(
        count_if(_is_record()).alias("records"),
        count_if(error_code == MALFORMED).alias("malformed_lines"),
        count_if(error_code == NULL_KEY).alias("null_key_lines"),
        F.min(when(error_code.isNotNull(), col("line_no"))).alias("first_bad_line"),
        bool_or("is_declared_header").alias("header_matches"),
    )
    status = when(col("malformed_lines") > 0, MALFORMED).when(
        col("null_key_lines") > 0, NULL_KEY
    )
    return file_stats.withColumn("verdict", status.otherwise(ACCEPTED))


def parse_records(
    entity: Entity, lines: DataFrame, rejected_files: DataFrame
) -> DataFrame:
    """Parse the entity's records into string columns plus ``path`` and ``line_no``, skipping ``rejected_files``."""
    records = lines.filter(_belongs_to(entity) & _is_record())
    accepted_records = skew_safe_join(
        records, rejected_files.select("path"), "path", "left_anti"
    )
    fields = [
        csv_fields.field_value(get("fields", index)).alias(name)
        for index, name in enumerate(entity.columns)
    ]
    return accepted_records.withColumn(
        "fields", csv_fields.split_fields(col("line"))
    ).select(*fields, "path", "line_no")


def _belongs_to(entity: Entity) -> Column:
    return col("path").startswith(f"{CSV_LANDING}/{entity.name}/")


def _is_record() -> Column:
    return (col("line_no") != 1) & (col("line") != "")
