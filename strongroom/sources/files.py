"""List, read, write, copy and move documents on the executors.

Spark's ``binaryFile`` source skips empty files and names that start with a dot or an underscore,
fails the job on one bad file and cannot write. An archive must account for every file, so these
operators map over DataFrames of paths instead. Only paths are shuffled, never file contents.

Every operation is idempotent, since Spark retries tasks after losing an executor.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import chain, islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from strongroom.functions.pdf_text import PAGE_COLUMNS, PageReader, examine, first_page
from strongroom.schema import to_ddl
from strongroom.session import checkpoint, qualify_path
from strongroom.sources.folder import UNKNOWN_SIZE, Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FINGERPRINT_SCHEMA = {"byte_count": "bigint", "sha256": "string"}

# Per-task limits on batch sizes and on concurrent requests to remote storage.
_FILE_BATCH_SIZE = 256
_LISTING_BATCH_SIZE = 10_000
_MAX_CONCURRENT_REQUESTS = 16
_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
_ARROW_TYPES |= {
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def resolve_shared_folder(spark: SparkSession, location: str) -> Folder:
    """Resolve ``location`` as Spark would, to a folder shared by all executors."""
    return Folder(qualify_path(spark, location))


def create_once(spark: SparkSession, folder: Folder, path: str, content: bytes) -> bool:
    """Atomically create a small file if it does not exist. Only one concurrent writer succeeds.

    On remote storage this relies on Hadoop's rename, which does not overwrite. Atomicity depends on
    the file system: rename is atomic on HDFS but not on S3.
    """
    if folder.is_local:
        return folder.claim(path, content)
    staging_path, _ = folder.write_unfinished(content)
    source, target = (
        spark._jvm.org.apache.hadoop.fs.Path(f"{folder.uri}/{name}")
        for name in (staging_path, path)
    )
    hadoop_fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        return hadoop_fs.mkdirs(target.getParent()) and hadoop_fs.rename(source, target)
    except Py4JJavaError:
        if not folder.exists(path):
            raise
        return False


def list_files(
    spark: SparkSession, folder: Folder, root_dirs: Sequence[str], levels: int = 1
) -> DataFrame:
    """List the ``path`` and ``size_bytes`` of every file under ``root_dirs``.

    Entries in the first ``levels`` levels are distributed across tasks, which stat the files and list
    the subdirectories. A single directory can only be listed sequentially; for a very large flat one,
    pass the storage inventory to ``filter_existing_files`` instead.
    """
    listing_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(root_dirs))).alias("path"),
        lit(None).cast("bigint").alias("size_bytes"),
    )
    for _ in range(levels):
        listing_df = repartition_across_cores(
            _expand_subfolders(listing_df, folder, recursive=False), "path"
        )
    return _expand_subfolders(listing_df, folder, recursive=True).filter(
        col("size_bytes").isNotNull()
    )


def filter_existing_files(inventory_df: DataFrame, folder: Folder) -> DataFrame:
    """Drop rows whose ``path`` is confirmed missing, and add ``size_bytes`` and ``modified_at``."""

    def stat_file(path: str) -> tuple:
        try:
            info = folder.info(path)
        except FileNotFoundError:
            return None, None
        return info.size, info.mtime

    metadata_schema = {"size_bytes": "bigint", "modified_at": "timestamp"}
    metadata_df = for_each_file(
        repartition_across_cores(inventory_df, "path"),
        folder,
        ["path"],
        metadata_schema,
        stat_file,
    )
    return metadata_df.filter(
        col("size_bytes").isNotNull() | col("error").isNotNull()
    ).drop("error")


def read_files(df: DataFrame, folder: Folder) -> DataFrame:
    """Add the ``content`` of each ``path``, or an ``error`` if the read fails."""
    return for_each_file(
        repartition_across_cores(df, "path"),
        folder,
        ["path"],
        {"content": "binary"},
        lambda path: (folder.read(path),),
    )


def fingerprint_files(df: DataFrame, folder: Folder) -> DataFrame:
    """Add the ``byte_count`` and ``sha256`` of each ``path``, or an ``error`` if the read fails."""
    return for_each_file(
        repartition_across_cores(df, "path"),
        folder,
        ["path"],
        FINGERPRINT_SCHEMA,
        lambda path: fingerprint(folder.read(path)),
    )


def inspect_files(
    df: DataFrame, folder: Folder, reader: PageReader = first_page
) -> DataFrame:
    """Read each ``path`` once and add its fingerprint and first page, or the reason it is unreadable."""

    def inspect_file(path: str) -> tuple:
        content = folder.read(path)
        return *fingerprint(content), *examine(content, reader)

    return for_each_file(
        repartition_across_cores(df, "path"),
        folder,
        ["path"],
        {**FINGERPRINT_SCHEMA, **PAGE_COLUMNS},
        inspect_file,
    )


def write_files(df: DataFrame, folder: Folder) -> DataFrame:
    """Eagerly write each ``content`` to its ``path``. Return each path with its ``error``, if any."""

    def write_file(path: str, content: bytes) -> tuple:
        folder.write(path, content)
        return ()

    return checkpoint(
        for_each_file(df, folder, ["path", "content"], {}, write_file, keep=["path"])
    )


def copy_files(
    df: DataFrame, folder: Folder, source_col: str, dest_col: str
) -> DataFrame:
    """Eagerly copy files. Add each copy's fingerprint, read back from the destination, or an ``error``."""

    def copy_file(source_path: str, dest_path: str) -> tuple:
        folder.write(dest_path, folder.read(source_path))
        return fingerprint(folder.read(dest_path))

    return checkpoint(
        for_each_file(
            repartition_across_cores(df, source_col),
            folder,
            [source_col, dest_col],
            FINGERPRINT_SCHEMA,
            copy_file,
        )
    )


def move_files(
    df: DataFrame, folder: Folder, source_col: str, dest_col: str
) -> DataFrame:
    """Eagerly move files, adding an ``error`` for each failed move.

    A file is moved only if its checksum matches ``sha256``, so a modified or replaced file stays in
    place. A move completed by another attempt is detected by the checksum at the destination.
    """

    def matches_checksum(path: str, sha256: str) -> bool:
        return folder.exists(path) and folder.sha256(path) == sha256

    def move_file(source_path: str, dest_path: str, sha256: str) -> tuple:
        try:
            if folder.sha256(source_path) != sha256:
                raise OSError(f"{source_path} has changed since it was judged")
            folder.move(source_path, dest_path)
        except OSError:
            if not matches_checksum(dest_path, sha256) or matches_checksum(
                source_path, sha256
            ):
                raise
        return ()

    return checkpoint(
        for_each_file(
            repartition_across_cores(df, source_col),
            folder,
            [source_col, dest_col, "sha256"],
            {},
            move_file,
        )
    )


def require_success(results_df: DataFrame) -> None:
    """Raise ``OSError`` with one of the error messages if any file operation failed."""
    if (
        failed_row := results_df.filter(col("error").isNotNull())
        .select("error")
        .first()
    ):
        raise OSError(failed_row.error)


def fingerprint(content: bytes) -> tuple[int, str]:
    """Return the byte count and SHA-256 hex digest of ``content``."""
    return len(content), hashlib.sha256(content).hexdigest()


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition to use all cores. Spark would otherwise size tasks by row size rather than file size."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *columns)


def for_each_file(
    df: DataFrame,
    folder: Folder,
    input_cols: Sequence[str],
    output_schema: Mapping[str, str],
    operation: Callable[..., tuple],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``operation`` with each row's ``input_cols`` and add the results as the ``output_schema`` columns.

    A storage error affects only its own row, which gets null outputs and the message in ``error``.
    """
    passthrough_schema = {
        name: data_type for name, data_type in df.dtypes if keep is None or name in keep
    }
    result_schema = {**output_schema, "error": "string"}

    def try_operation(*values: object) -> tuple:
        try:
            return *operation(*values), None
        except OSError as error:
            return *[None] * len(output_schema), str(error)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            map_fn = map if folder.is_local else pool.map
            for batch in batches:
                for start in range(0, batch.num_rows, _FILE_BATCH_SIZE):
                    rows = batch.slice(start, _FILE_BATCH_SIZE)
                    results = zip(
                        *map_fn(
                            try_operation,
                            *(rows[name].to_pylist() for name in input_cols),
                        )
                    )
                    columns = [
                        pa.array(values, _ARROW_TYPES[data_type])
                        for values, data_type in zip(results, result_schema.values())
                    ]
                    yield pa.record_batch(
                        [*(rows[name] for name in passthrough_schema), *columns],
                        names=[*passthrough_schema, *result_schema],
                    )

    return df.select(*dict.fromkeys([*passthrough_schema, *input_cols])).mapInArrow(
        process_partition, to_ddl({**passthrough_schema, **result_schema})
    )


def _expand_subfolders(
    listing_df: DataFrame, folder: Folder, recursive: bool
) -> DataFrame:
    """Replace each directory row (null size) with its entries. The final, recursive pass fetches file sizes."""

    def fetch_file_sizes(paths: list[str]) -> Iterator[tuple[str, int]]:
        for path in paths:
            with suppress(FileNotFoundError):
                yield path, folder.info(path).size

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*batch.to_pydict().values()))
            passthrough_files = [
                (path, size)
                for path, size in rows
                if size is not None and (size != UNKNOWN_SIZE or not recursive)
            ]
            paths_to_stat = [
                path for path, size in rows if size == UNKNOWN_SIZE and recursive
            ]
            dir_listings = (
                folder.entries(path, recursive, measure=recursive)
                for path, size in rows
                if size is None
            )
            entries = chain(
                passthrough_files,
                fetch_file_sizes(paths_to_stat),
                chain.from_iterable(dir_listings),
            )
            while page := list(islice(entries, _LISTING_BATCH_SIZE)):
                yield pa.record_batch(list(zip(*page)), schema=batch.schema)

    return listing_df.mapInArrow(expand_partition, "path string, size_bytes bigint")
