"""Spark session configuration, shared scratch storage and concurrent execution of independent actions."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from strongroom.errors import SettingsError

Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Prevent loss of decimal places when subtracting or multiplying amounts.
    "spark.sql.decimalOperations.allowPrecisionLoss": "false",
    # Joins on hot keys (a standing order or guest account) rely on AQE splitting the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Writes need skew handling too, since most target a single daily partition.
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Otherwise a small cached batch keeps as many partitions as the largest table needs.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Applied to sessions that the library creates; most cannot be changed at runtime.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2,000 shuffle partitions Spark otherwise reports average block sizes, which hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The default encoding has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A weekly cycle builds hundreds of query plans; these two reduce plan construction and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In local mode, files are cheap to list and open, and even small writes to many date
# partitions are worth parallelizing across cores.
SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.files.openCostInBytes": "512KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
}

# Short values take about 30 times as much space in a hash table as in a file or shuffle block.
_BYTE_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 << 20,
}
_COUNTED_PER_TASK = 1 << 20


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for this library."""
    builder = SparkSession.builder.appName("strongroom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings, preserving any other tuning set by the caller."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    parallelism = str(spark.sparkContext.defaultParallelism)
    # Tables are read by explicit file paths, so Spark would otherwise launch one listing task per file.
    defaults = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    if _is_single_machine(spark):
        defaults |= {
            **SINGLE_MACHINE_DEFAULTS,
            "spark.sql.shuffle.partitions": parallelism,
        }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI. As in Spark, a path without a scheme uses Hadoop's default file system.

    On a cluster, that default must not be node-local disk. Use ``file:///...`` for a directory that is
    mounted on every node.
    """
    if location.startswith("file:") or "://" in location:
        return location
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    default_fs = spark.conf.get("fs.defaultFS", None) or hadoop_conf.get("fs.defaultFS")
    if not default_fs.startswith("file:"):
        if not location.startswith("/"):
            raise SettingsError(
                f"give {location!r} as an absolute path on {default_fs}"
            )
        return default_fs.rstrip("/") + location
    if not _is_single_machine(spark):
        raise SettingsError(
            f"{location!r} would be each machine's own disk; name its file system, as in hdfs://"
        )
    return f"file://{os.path.abspath(location)}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's checkpoint directory, which all executors can access."""
    return f"{checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet, so the optimizer sees the actual size.

    A small result can then be broadcast, which avoids shuffling the large side of a join.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``measured`` whose results are readable until the context exits.

    Results are written to a new temporary directory that is deleted on exit, even after an error.
    """
    scratch_dir = new_scratch_path(spark, "tables")
    try:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _materialize_to_parquet(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` until the context exits, so the optimizer sees the actual size.

    Lineage is preserved, so lost partitions can be recomputed.
    """
    try:
        rows.persist().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def counting(spark: SparkSession, values: int) -> Iterator[None]:
    """Temporarily scale partitioning for aggregations over as many as ``values`` distinct values.

    Spark sizes tasks by compressed bytes, so their hash tables would grow with the input. Unlike a
    repartition, changing settings keeps partial aggregation before the shuffle, where it collapses hot keys.
    """
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    partition_settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    original_conf = {
        name: spark.conf.get(name, None)
        for name in (*_BYTE_SIZE_SETTINGS, *partition_settings)
    }
    num_partitions = max(
        values // _COUNTED_PER_TASK + 1,
        int(
            original_conf[partition_settings[1]]
            or spark.conf.get(partition_settings[0])
        ),
    )
    try:
        for name in partition_settings:
            spark.conf.set(name, num_partitions)
        for name, max_bytes in _BYTE_SIZE_SETTINGS.items():
            spark.conf.set(
                name,
                min(max_bytes, parse_byte_size(original_conf[name] or str(max_bytes))),
            )
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps as concurrent Spark jobs. Wait for all to finish before raising the first error."""
    steps = list(steps)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's directory under ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not _is_single_machine(spark):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="strongroom-"))
    return sc.getCheckpointDir()
