"""Access to the tables and document folders under an archive root."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strongroom.errors import SettingsError
from strongroom.schema import CORE_TABLES, Entity, TableSpec
from strongroom.session import configure
from strongroom.sources.files import resolve_shared_folder
from strongroom.sources.table import Table

ZONES = ("raw", "curated", "cold", "ops", "live", "reports")

# Metadata flag set on a cold table while some of its keys may also be in the active table.
MAY_OVERLAP = "may_overlap"


class Archive:
    """The storage entry point for all jobs. Creating an instance does not read or write any data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not root or not root.strip():
            raise SettingsError("the archive root is missing")
        self.spark = configure(spark)
        self.folder = resolve_shared_folder(spark, root)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.folder.uri}/{spec.zone}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current version of a table, or return an empty DataFrame if it does not exist."""
        return self.table(spec).read()

    def create_tables(self) -> None:
        """Create the six curated and four operational tables, skipping any that already exist."""
        for spec in CORE_TABLES:
            self.table(spec).create()

    def records(self, entity: Entity) -> DataFrame:
        """Union an entity's active and cold records. An anti join is only needed during a move or merge."""
        active_table = self.table(entity.curated_table)
        cold_table = self.table(entity.cold_table)
        while version := cold_table.version():
            may_overlap = cold_table.marks().get(MAY_OVERLAP)
            cold_df = cold_table.read()
            active_df = active_table.read()
            if version == cold_table.version():
                cold_df = (
                    cold_df.join(active_df, entity.key, "left_anti")
                    if may_overlap
                    else cold_df
                )
                return active_df.unionByName(cold_df)
        return active_table.read()

    @contextmanager
    def displacing_cold(self, entity: Entity, keys_df: DataFrame) -> Iterator[None]:
        """Wrap a write to the active table, then delete the keys in ``keys_df`` from the cold table."""
        cold_table = self.table(entity.cold_table)
        if not cold_table.exists():
            yield
            return
        previous_flag = cold_table.marks().get(MAY_OVERLAP, 0)
        cold_table.mark({MAY_OVERLAP: 1})
        yield
        cold_table.replace_keys(keys_df, marks={MAY_OVERLAP: previous_flag})

    def tables(self) -> list[Table]:
        """List all tables stored under the root. Their specs have no column definitions."""
        specs = (
            TableSpec(path.removeprefix(f"{zone}/"), {}, zone=zone)
            for zone in ZONES
            for path, _ in self.folder.entries(zone)
        )
        return [table for table in map(self.table, specs) if table.exists()]
