"""Count the tokens of each document in flat token files, which have separators but no index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from strongroom.llm.batches import Columns, map_partitions
from strongroom.operators.ordered import with_running_total
from strongroom.session import measured
from strongroom.sources.files import repartition_across_cores
from strongroom.sources.folder import Folder


def count_tokens(
    files: DataFrame,
    folder: Folder,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 20,
    blocks_per_group: int = 4096,
) -> DataFrame:
    """Return each document's zero-based ``ordinal``, ``start``, ``n_tokens`` (separator included) and ``terminated``.

    ``files`` lists ``path`` and ``size_bytes`` within ``folder``. Sorted by path, the files form one stream
    of ``dtype`` token ids, in which a document may span any number of blocks and files. Tasks scan
    blocks of ``block_tokens`` ids for ``end_id`` independently. A prefix scan over the block summaries
    then gives each block the number of preceding documents and the end offset of the last one.

    Two consecutive separators produce a one-token document. Ids after the last separator form an
    unterminated document. Empty files and rows with nulls are ignored, duplicate listings are read
    once, and a file that ends partway through an id raises ``ValueError``.
    """
    bytes_per_token = np.dtype(dtype).itemsize

    def find_document_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids = np.frombuffer(
                folder.read(block["path"], block["offset"], block["size"]), dtype
            )
            if ids.nbytes != block["size"]:
                raise OSError(f"{block['path']} is shorter than listed")
            is_end = ids == end_id
            is_unterminated = block["is_last"] and not is_end[-1]
            is_end[-1] |= is_unterminated
            ends = block["block"] + np.flatnonzero(is_end) + 1
            if len(ends):
                yield [block["block"]], [len(ends)], ends[-1:], [is_unterminated], [
                    ends
                ]

    blocks = repartition_across_cores(
        _plan_blocks(files, bytes_per_token, block_tokens * bytes_per_token), "block"
    )
    summaries = "block bigint, documents bigint, last_end bigint, is_cut_off boolean, ends array<bigint>"
    summaries = measured(map_partitions(blocks, find_document_ends, summaries))
    group = call_function("div", col("block"), lit(block_tokens * blocks_per_group))
    with_offsets = summaries.join(
        _prefix_scan(
            summaries.select("block", "documents", "last_end", group.alias("group"))
        ),
        "block",
    )

    def build_document_struct(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), "end_before")
        return struct(
            (col("documents_before") + index).alias("ordinal"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (~col("is_cut_off") | (end < col("last_end"))).alias("terminated"),
        )

    return with_offsets.select(inline(transform("ends", build_document_struct)))


def _plan_blocks(files: DataFrame, bytes_per_token: int, block_bytes: int) -> DataFrame:
    """Return the byte ranges to scan. Each block is identified by the global offset of its first token."""
    size = col("size_bytes")
    files = (
        files.select("path", size.cast("bigint")).dropna().filter(size > 0).distinct()
    )
    files = measured(
        with_running_total(measured(files), [], ["path"], "size_bytes", "reach")
    )
    total_bytes, misaligned_path = files.agg(
        F.max("reach"), F.min(when(size % bytes_per_token != 0, col("path")))
    ).first()
    if misaligned_path is not None:
        raise ValueError(f"{misaligned_path} ends within an id")
    blocks = files.withColumn(
        "offset", explode(sequence(lit(0), size - 1, lit(block_bytes)))
    )
    start = col("reach") - size + col("offset")
    length = least(size - col("offset"), lit(block_bytes))
    return blocks.select(
        "path",
        "offset",
        length.alias("size"),
        call_function("div", start, lit(bytes_per_token)).alias("block"),
        (start + length == lit(total_bytes)).alias("is_last"),
    )


def _prefix_scan(summaries: DataFrame) -> DataFrame:
    """Return the count and last end offset of the documents before each block, scanning across, then within, groups."""
    preceding_groups = Window.orderBy("group").rowsBetween(
        Window.unboundedPreceding, -1
    )
    group_offsets = summaries.groupBy("group").agg(
        F.sum(F.sum("documents")).over(preceding_groups).alias("carried_documents"),
        F.max(F.max("last_end")).over(preceding_groups).alias("carried_end"),
    )
    preceding_blocks = (
        Window.partitionBy("group")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    zero = lit(0)
    documents_before = coalesce("carried_documents", zero) + coalesce(
        F.sum("documents").over(preceding_blocks), zero
    )
    end_before = greatest("carried_end", F.max("last_end").over(preceding_blocks), zero)
    with_offsets = summaries.join(group_offsets, "group")
    return with_offsets.select(
        "block",
        documents_before.alias("documents_before"),
        end_before.alias("end_before"),
    )
