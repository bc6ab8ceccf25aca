"""Clean and deduplicate raw string rows into one typed row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, when

from strongroom.errors import NullKeyError
from strongroom.schema import Entity


def clean(entity: Entity, raw: DataFrame) -> DataFrame:
    """Parse each of the entity's columns as its declared type, preserving other columns and all rows."""
    return raw.withColumns(
        {name: field_type.read(col(name)) for name, field_type in entity.fields.items()}
    )


def deduplicate_by_ranking(
    df: DataFrame, key_cols: Sequence[str], ranking_cols: Sequence[str]
) -> DataFrame:
    """Return each key with the ``ranking_cols`` of its highest-ranked row. Nulls rank lowest.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the
    shuffle, and the result is independent of row order.
    """
    return (
        df.groupBy(*key_cols)
        .agg(F.max(struct(*ranking_cols)).alias("_kept"))
        .select(*key_cols, "_kept.*")
    )


def latest(entity: Entity, cleaned: DataFrame) -> DataFrame:
    """Return the highest-ranked row from each non-null key's latest load, with its ``ingest_date``."""
    deduplicated = deduplicate_by_ranking(
        drop_null_keys(entity, cleaned),
        [entity.key],
        ["ingest_date", *_ranking_columns(entity)],
    )
    return deduplicated.select(*entity.columns, "ingest_date")


def curate(entity: Entity, raw: DataFrame) -> DataFrame:
    """Return the latest typed version of each record in the raw loads."""
    return latest(entity, clean(entity, raw))


def deduplicate_per_load(entity: Entity, raw: DataFrame) -> DataFrame:
    """Return the cleaned row that each load would have stored for each non-null key."""
    return deduplicate_by_ranking(
        clean(entity, drop_null_keys(entity, raw)),
        [entity.key, "ingest_date"],
        _ranking_columns(entity),
    )


def drop_null_keys(entity: Entity, df: DataFrame) -> DataFrame:
    return df.filter(col(entity.key).isNotNull())


def get_null_key_rows(entity: Entity, df: DataFrame) -> DataFrame:
    return df.filter(col(entity.key).isNull())


def require_keys(entity: Entity, df: DataFrame) -> None:
    """Raise ``NullKeyError`` if any row has a null key."""
    if null_key_count := get_null_key_rows(entity, df).count():
        raise NullKeyError(
            f"the {entity.name} load is refused: {null_key_count} rows have no {entity.key}"
        )


def build_change_feed(
    entity: Entity, target: DataFrame, source: DataFrame
) -> DataFrame:
    """Return the changes that upserting the curated ``source`` rows into ``target`` would make.

    Emits one row per new (INSERT) or changed (UPDATE) key, with the changed columns and the
    number of values that would be overwritten by null.
    """
    value_cols = entity.columns[1:]
    existing = target.select(entity.key, struct(*value_cols).alias("old"))
    changed_cols = [
        when(~col(name).eqNullSafe(col("old")[name]), name) for name in value_cols
    ]
    nulled_flags = [
        (col(name).isNull() & col("old")[name].isNotNull()).cast("bigint")
        for name in value_cols
    ]
    is_new = col("old").isNull()
    changes = source.join(existing, entity.key, "left").select(
        entity.label(),
        col(entity.key).alias("record_id"),
        when(is_new, "INSERT").otherwise("UPDATE").alias("change_type"),
        when(~is_new, concat_ws(",", *changed_cols)).alias("changed_columns"),
        sum(nulled_flags).alias("nulled_columns"),
    )
    return changes.filter(~col("changed_columns").eqNullSafe(""))


def _ranking_columns(entity: Entity) -> list[str]:
    return list(dict.fromkeys([*entity.recency, *entity.columns[1:]]))
