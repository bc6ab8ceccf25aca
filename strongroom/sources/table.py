"""Parquet tables with atomic, copy-on-write commits.

Plain Parquet has no MERGE, UPDATE or DELETE, and overwriting a directory in place loses data if the
job fails. Spark therefore writes each change to a new subdirectory, and a small version file, written
last, commits it by listing the table's active files. A change rewrites only the files that contain
affected rows. No files are deleted: ``plans.expiry`` lists what an operator may expire.

Commits use optimistic concurrency control: only one writer can create a given version. Other writers
retry with the next version, unless they have rewritten files that are no longer active.
"""

from __future__ import annotations

import json
import operator
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    substring_index,
    timestamp_seconds,
    to_date,
    xxhash64,
)

from strongroom.errors import ConcurrentWriteError
from strongroom.operators.joins import union_all
from strongroom.schema import TableSpec, to_ddl
from strongroom.session import cached
from strongroom.sources.files import create_once, resolve_shared_folder

Transform = Callable[[DataFrame], DataFrame]
CommitMarkers = Mapping[str, int]

_DATA, _VERSIONS = "data", "versions"
_WRITE_ID, _FILE = "write_id", "_file"

# Broadcast the keys if their estimated size, including a per-key overhead, is within this limit.
_BROADCAST_BYTES, _KEY_OVERHEAD = 64 << 20, 48


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given columns that the optimizer recognises as empty."""
    null_columns = [
        lit(None).cast(data_type).alias(name) for name, data_type in columns.items()
    ]
    return spark.range(1).select(*null_columns).filter(lit(False))


@dataclass(frozen=True)
class _Version:
    number: int = 0
    files: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)
    committed_at: float = 0


class Table:
    """A versioned Parquet table with a declared schema and layout.

    A write can include commit markers (``marks``), such as a stream's batch ID. They are committed
    atomically with the rows, so after a failure a writer can check the table to see if its write committed.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = resolve_shared_folder(spark, location)

    def exists(self) -> bool:
        return self.folder.exists(_version_path(1))

    def version(self) -> int:
        """Return the latest version number, or 0. Versions are contiguous, so exponential search avoids a listing."""
        step = 1
        while self.folder.exists(_version_path(step)):
            step *= 2
        latest = 0
        while step := step // 2:
            latest += step * self.folder.exists(_version_path(latest + step))
        return latest

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish([], [], None)

    def marks(self) -> CommitMarkers:
        """Return the latest value of each commit marker."""
        return self._current().marks

    def mark(self, marks: CommitMarkers) -> None:
        """Store commit markers without changing any rows."""
        self._publish([], [], marks)

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the current version; later writes do not affect the result.

        ``first_day`` and ``last_day`` are inclusive bounds on the partitioning date. Other partitions are pruned.
        """
        df = self._scan(self._current().files)
        partitioning = self.spec.partitioning
        for day, compare in ((first_day, operator.ge), (last_day, operator.le)):
            if day:
                df = df.filter(
                    compare(col(partitioning.column), partitioning.derive(lit(day)))
                )
                df = df.filter(compare(to_date(partitioning.source), day))
        return df.select(*self.spec.columns)

    def append(self, df: DataFrame, marks: CommitMarkers | None = None) -> None:
        self._publish(self._write(df), [], marks)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows. ``df`` may be derived from the table itself."""
        replaced_files = self._current().files
        self._publish(self._write(df), replaced_files, None)

    def revise(
        self,
        row_filter: Transform,
        transform: Transform,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Rewrite the files that contain a row selected by ``row_filter``.

        ``transform`` receives all rows in those files and returns their replacements.
        """
        files = self._files_holding(row_filter)
        updated_df = transform(self._scan(files).select(*self.spec.columns))
        self._publish(self._write(updated_df), files, marks)

    def upsert(
        self,
        df: DataFrame,
        combine: Transform | None = None,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Upsert ``df`` by key, replacing matched rows in full and inserting the rest.

        If given, ``combine`` builds the new rows from the union of ``df`` and the matched existing rows.
        """
        with cached(df.select(*self.spec.columns)) as new_df:
            keys_df = new_df.select(*self.spec.key)
            self._replace(
                keys_df,
                lambda old_df: (
                    combine(old_df.unionByName(new_df)) if combine else new_df
                ),
                marks,
            )

    def replace_keys(
        self,
        keys_df: DataFrame,
        df: DataFrame | None = None,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Atomically delete the rows whose key is in ``keys_df`` and insert ``df``."""
        self._replace(keys_df.select(*self.spec.key), lambda _: df, marks)

    def replace_matching(
        self, values_df: DataFrame, transform: Transform | None = None
    ) -> None:
        """Delete the rows matching ``values_df`` on all its columns, or replace them using ``transform`` if given."""
        self._replace(values_df, transform or (lambda _: None), None)

    def replace_where(self, condition: Column, df: DataFrame | None = None) -> None:
        """Atomically delete the rows where ``condition`` is true and insert ``df``."""
        files = self._files_holding(lambda existing_df: existing_df.filter(condition))
        self._publish(
            self._write(df, self._scan(files).filter(~condition.eqNullSafe(True))),
            files,
            None,
        )

    def compact(self, small_file_bytes: int = 16 << 20) -> None:
        """Compact the small files left by appends and streams, in partitions that have more than one."""
        active_files = self._current().files
        sizes = self._file_sizes(_DATA)
        small_files = defaultdict(list)
        for path in active_files:
            if sizes[path] < small_file_bytes:
                _, _, *partition, _ = path.split("/")
                small_files[tuple(partition)].append(path)
        if files_to_compact := [
            path for paths in small_files.values() if len(paths) > 1 for path in paths
        ]:
            self._publish(
                self._write(self._scan(files_to_compact)), files_to_compact, None
            )

    def file_history(self) -> DataFrame:
        """Return the ``path`` of every committed file and its ``superseded_at`` time (null if still active)."""
        schema = "number bigint, files array<string>, replaced array<string>, committed_at double"
        reader = self.spark.read.schema(schema).option("mode", "FAILFAST")
        latest = self.version()
        versions_df = reader.json(f"{self.folder.uri}/{_VERSIONS}").filter(
            col("number") <= latest
        )
        superseded_at = timestamp_seconds("committed_at").alias("superseded_at")
        active_df = reader.json(f"{self.folder.uri}/{_version_path(latest)}").select(
            explode("files").alias("path")
        )
        return versions_df.select(
            explode("replaced").alias("path"), superseded_at
        ).unionByName(active_df, True)

    def superseded_rows(self) -> DataFrame:
        """Return the rows in superseded or uncommitted files, each with its source ``file``."""
        inactive_files = {
            path for path in self._file_sizes(_DATA) if "/_" not in path
        }.difference(self._current().files)
        return self._located(inactive_files).withColumnRenamed(_FILE, "file")

    def _replace(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame | None],
        marks: CommitMarkers | None,
    ) -> None:
        """Replace the rows matching ``keys_df`` with the result of applying ``transform`` to them.

        Unmatched rows in the affected files are already clustered, so they are copied without a shuffle.
        If the keys are too large to broadcast, those rows are repartitioned by source file after the join.
        """
        join_keys = keys_df.columns
        key_bytes = (
            keys_df.agg(
                F.sum(octet_length(concat_ws("", *join_keys)) + _KEY_OVERHEAD)
            ).first()[0]
            or 0
        )
        keys_df = broadcast(keys_df) if key_bytes <= _BROADCAST_BYTES else keys_df
        files = (
            self._files_holding(lambda df: df.join(keys_df, join_keys, "left_semi"))
            if key_bytes
            else []
        )
        existing_df = self._located(files)
        unmatched_df = existing_df.join(keys_df, join_keys, "left_anti")
        unmatched_df = (
            unmatched_df
            if key_bytes <= _BROADCAST_BYTES
            else unmatched_df.repartition(_FILE)
        )
        matched_df = existing_df.join(keys_df, join_keys, "left_semi").select(
            *self.spec.columns
        )
        self._publish(self._write(transform(matched_df), unmatched_df), files, marks)

    def _file_sizes(self, top: str) -> dict[str, int]:
        return {
            path: size
            for path, size in self.folder.entries(top, recursive=True)
            if path.endswith(".parquet")
        }

    def _scan(self, files: Collection[str]) -> DataFrame:
        columns = {**self.spec.columns, _WRITE_ID: "string"}
        if partitioning := self.spec.partitioning:
            columns[partitioning.column] = partitioning.data_type
        if not files:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", f"{self.folder.uri}/{_DATA}"
        )
        return reader.parquet(*(f"{self.folder.uri}/{path}" for path in files))

    def _located(self, files: Collection[str]) -> DataFrame:
        source_file = col("_metadata.file_path") if files else lit("")
        return self._scan(files).select(*self.spec.columns, source_file.alias(_FILE))

    def _files_holding(self, row_filter: Transform) -> list[str]:
        files = self._current().files
        if not files:
            return []
        rel_path = substring_index(_FILE, "/", -len(files[0].split("/")))
        return [
            row[0]
            for row in row_filter(self._located(files))
            .select(_FILE)
            .distinct()
            .select(rel_path)
            .collect()
        ]

    def _sort_order(self) -> list[str]:
        partitioning = self.spec.partitioning
        return [*([partitioning.column] if partitioning else []), *self.spec.clustering]

    def _shaped(self, df: DataFrame) -> DataFrame:
        df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.spec.columns.items()
            )
        )
        partitioning = self.spec.partitioning
        return (
            df.withColumn(
                partitioning.column, partitioning.derive(col(partitioning.source))
            )
            if partitioning
            else df
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Repartition rows evenly across tasks, co-locating nearby clustering values in the same files."""
        if not self.spec.clustering:
            return self._shaped(df).hint("rebalance", *self._sort_order())
        # The trailing hash acts as a salt, letting a skewed clustering value span several range partitions.
        salt = xxhash64(*(self.spec.key or self.spec.columns))
        return self._shaped(df).repartitionByRange(*self._sort_order(), salt)

    def _write(
        self, df: DataFrame | None, prepartitioned_df: DataFrame | None = None
    ) -> list[str]:
        """Write both DataFrames to new files and return their paths. Only ``df`` is repartitioned."""
        dfs = [self._arrange(df)] if df is not None else []
        dfs += (
            [self._shaped(prepartitioned_df)] if prepartitioned_df is not None else []
        )
        output_df = union_all(dfs)
        partitioning = self.spec.partitioning
        if self.spec.clustering:
            output_df = output_df.sortWithinPartitions(*self._sort_order())
        output_dir = f"{_DATA}/{_WRITE_ID}={uuid.uuid4().hex}"
        output_df.write.parquet(
            f"{self.folder.uri}/{output_dir}",
            partitionBy=partitioning and partitioning.column,
        )
        # Exclude files that failed task attempts left in Spark's _temporary directory.
        return [path for path in self._file_sizes(output_dir) if "/_" not in path]

    def _current(self) -> _Version:
        version = self.version()
        return (
            _Version(**json.loads(self.folder.read(_version_path(version))))
            if version
            else _Version()
        )

    def _publish(
        self, added: list[str], replaced: list[str], marks: CommitMarkers | None
    ) -> None:
        while True:
            current = self._current()
            if not set(replaced) <= set(current.files):
                raise ConcurrentWriteError(
                    f"{self.spec.name} was changed by another writer; run the job again"
                )
            files = sorted(set(current.files).difference(replaced).union(added))
            version = _Version(
                current.number + 1,
                files,
                {**current.marks, **(marks or {})},
                replaced,
                time.time(),
            )
            path = _version_path(version.number)
            if create_once(
                self.spark, self.folder, path, json.dumps(asdict(version)).encode()
            ):
                return
            if not self.folder.exists(path):
                raise OSError(f"cannot write {self.folder.uri}/{path}")


def _version_path(version: int) -> str:
    return f"{_VERSIONS}/{version:012d}.json"
