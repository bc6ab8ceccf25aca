"""Read and write CSV deliveries as rows of ``path`` (relative to the archive root), ``line_no`` and ``line``.

Spark's text source splits large files across tasks, but it skips names that start with a dot or an
underscore and fails on some that contain a colon. These files are read from copies with escaped
names, so every delivered file is loaded and reported under its original path.

A large file may arrive in parts: ``<name>.from-line-<12 digits>`` continues ``<name>`` at that line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    greatest,
    instr,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    url_decode,
)

from strongroom.operators.joins import union_all
from strongroom.session import cached, checkpoint, new_scratch_path
from strongroom.sources.files import (
    for_each_file,
    require_success,
    resolve_shared_folder,
    repartition_across_cores,
)
from strongroom.sources.folder import Folder
from strongroom.sources.table import create_empty_df

CSV_LANDING = "landing/csv"
LINES_SCHEMA = {"path": "string", "line_no": "bigint", "line": "string"}

# File streams process a backlog in size-limited micro-batches and never skip a file because of its age.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(64 << 30), "maxFileAge": "36500d"}
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_LINE_END = "\r\n"
_LINES_PER_CHUNK = 2000
_PART_MARKER = ".from-line-"

# Patterns for paths that Spark cannot read, and for the characters to escape when copying them.
_UNREADABLE_PATH_PATTERN = r"/[._]|:|\._COPYING_(/|$)"
_ESCAPE_PATTERN = re.compile(r"(?<=/)[._]|[%:]|(?<=\._COPYING)_")


def read_delivery(
    spark: SparkSession, folder: Folder
) -> AbstractContextManager[DataFrame]:
    """Return a context manager yielding the numbered lines of the files currently under ``landing/csv``."""
    if not folder.exists(CSV_LANDING):
        return nullcontext(create_empty_df(spark, LINES_SCHEMA))
    staging = resolve_shared_folder(spark, new_scratch_path(spark, "delivery"))
    copy_unreadable_files(spark, folder, staging)
    reader = spark.read.options(**_TEXT_OPTIONS)
    roots = [root for root in (folder, staging) if root.exists(CSV_LANDING)]
    text_dfs = (
        _with_source_metadata(
            reader.text(f"{root.uri}/{CSV_LANDING}"), root, root is staging
        )
        for root in roots
    )
    return numbered_lines(union_all(text_dfs))


def stream_delivery(spark: SparkSession, folder: Folder, staging: Folder) -> DataFrame:
    """Stream text as files land or are staged by ``copy_unreadable_files``. Micro-batches contain whole files."""
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, maxFileAge=FILE_STREAM_OPTIONS["maxFileAge"]
    )
    for root in (folder, staging):
        root.make_folder(CSV_LANDING)
    return union_all(
        _with_source_metadata(
            reader.text(f"{root.uri}/{CSV_LANDING}"), root, root is staging
        )
        for root in (folder, staging)
    )


def copy_unreadable_files(spark: SparkSession, folder: Folder, staging: Folder) -> None:
    """Copy delivered files that Spark cannot read to ``staging`` under escaped names, skipping existing copies."""

    def copy_file(path: str, escaped_path: str) -> tuple:
        staging.write(escaped_path, folder.chunks(path))
        return ()

    entries = folder.entries(CSV_LANDING, recursive=True, measure=False)
    unreadable_paths = (
        path
        for path, size in entries
        if size is not None and re.search(_UNREADABLE_PATH_PATTERN, path)
    )
    path_pairs = (
        (path, _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", path))
        for path in unreadable_paths
    )
    if pending := [
        (path, escaped_path)
        for path, escaped_path in path_pairs
        if not staging.exists(escaped_path)
    ]:
        pending_df = repartition_across_cores(
            spark.createDataFrame(pending, "path string, escaped string"), "path"
        )
        require_success(
            checkpoint(
                for_each_file(pending_df, folder, pending_df.columns, {}, copy_file)
            )
        )


@contextmanager
def numbered_lines(text: DataFrame) -> Iterator[DataFrame]:
    """Assign per-file line numbers without shuffling a whole file into one partition.

    A task reads a block's lines in order, so they get consecutive IDs. Adding the cumulative line
    count of earlier blocks, computed over one row per block, gives the line number within the file.
    Caching pins each task's blocks, so a retried task generates the same IDs.
    """
    part_keys = ["path", "first_line"]
    block_keys = [*part_keys, "block_start"]
    cumulative_window = Window.partitionBy(*part_keys).orderBy("block_start")
    offset = (
        col("first_line") - 1 + F.sum(count("*")).over(cumulative_window) - F.max("id")
    ).alias("shift")
    with (
        cached(text.withColumn("id", monotonically_increasing_id())) as lines,
        cached(lines.groupBy(*block_keys).agg(offset)) as offsets_df,
    ):
        yield lines.join(offsets_df, block_keys).select(
            "path", (col("id") + col("shift")).alias("line_no"), "line"
        )


def write_delivery(
    lines: DataFrame, folder: Folder, pieces_per_part: int = 500
) -> None:
    """Write numbered lines to files, filling gaps in the numbering with blank lines.

    Lines are concatenated into chunks in parallel. A file with more than ``pieces_per_part`` chunks (a
    million lines by default) is split into parts, each written by one task that streams its chunks in order.
    """

    def format_padded_line(entry: Column, index: Column) -> Column:
        gap = coalesce(
            entry["line_no"] - get("entries", index - 1)["line_no"] - 1, lit(0)
        )
        return concat(
            repeat(lit(_LINE_END), gap.cast("int")), entry["line"], lit(_LINE_END)
        )

    def encode_chunks(
        chunks: Iterator[tuple[str, int, int, int, str]], last_written_line: int
    ) -> Iterator[bytes]:
        for path, _, first_line, last_line, text in chunks:
            if text.count("\n") != last_line - first_line + 1:
                raise ValueError(
                    f"one of the lines {first_line} to {last_line} of {path} holds a line end"
                )
            yield (_LINE_END * (first_line - last_written_line - 1) + text).encode()
            last_written_line = last_line

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (path, line_offset), chunks in groupby(rows, key=itemgetter(0, 1)):
            folder.write(
                f"{path}{_PART_MARKER}{line_offset + 1:012d}" if line_offset else path,
                encode_chunks(chunks, line_offset),
            )
            yield pa.record_batch({"path": [path]})

    chunks_df = lines.groupBy(
        "path", floor((col("line_no") - 1) / _LINES_PER_CHUNK)
    ).agg(
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        sort_array(collect_list(struct("line_no", "line"))).alias("entries"),
    )
    line_offset = (
        col("first") - 1 - (col("first") - 1) % (pieces_per_part * _LINES_PER_CHUNK)
    ).alias("before")
    text = array_join(transform("entries", format_padded_line), "").alias("text")
    parts_df = repartition_across_cores(
        chunks_df.select("path", line_offset, "first", "last", text), "path", "before"
    )
    written_df = parts_df.sortWithinPartitions("path", "first").mapInArrow(
        write_partition, "path string"
    )
    written_df.write.format("noop").mode("append").save()


def _with_source_metadata(
    text: DataFrame, folder: Folder, is_escaped: bool
) -> DataFrame:
    def decode_path(path: Column) -> Column:
        return url_decode(replace(path, lit("+"), lit("%2B")))

    root = re.sub(r"^\w+://[^/]*", "", folder.uri)
    abs_path = decode_path(col("_metadata.file_path"))
    rel_path = substr(
        abs_path, instr(abs_path, f"{root}/{CSV_LANDING}/") + len(root) + 1
    )
    # A filter on the file path alone prunes the file from the scan before it is opened.
    text, rel_path = (
        (text, decode_path(rel_path))
        if is_escaped
        else (text.filter(~rel_path.rlike(_UNREADABLE_PATH_PATTERN)), rel_path)
    )
    part_pattern = rf"{re.escape(_PART_MARKER)}(\d{{12}})\z"
    return text.select(
        rel_path.alias("name"),
        col("_metadata.file_block_start").alias("block_start"),
        "value",
    ).select(
        regexp_replace("name", part_pattern, "").alias("path"),
        greatest(
            lpad(regexp_extract("name", part_pattern, 1), 12, "0").cast("bigint"),
            lit(1),
        ).alias("first_line"),
        "block_start",
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
