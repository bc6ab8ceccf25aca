"""Write a tokenised corpus to compressed files, sorted by document id, and read documents back.

A store is a folder of data files and a Parquet ``manifest`` that is written last. All numbers are
little-endian. File layout::

    blocks (see ``pfor``) | start offset of each block, and end offset of the last (8 bytes each)
    | per document: id (8), id validity flag (1), end token offset (8)
    | number of blocks (8) | number of documents (8) | "PFORIDS1"
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from strongroom.llm import corpus, pfor
from strongroom.llm.batches import (
    Columns,
    RaggedArray,
    map_partitions,
    lengths_to_offsets,
)
from strongroom.llm.tokenizer import TOKEN_ID_DTYPE, Encoder
from strongroom.operators.ordered import with_running_total
from strongroom.session import measured
from strongroom.sources.files import resolve_shared_folder, repartition_across_cores
from strongroom.sources.folder import Folder

_MAGIC = b"PFORIDS1"
_FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])
_BLOCK_START_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_TOKENS_PER_BATCH = 1 << 19


def write(
    documents: DataFrame, encode: Encoder, location: str, percentile: float = 90
) -> DataFrame:
    """Encode all rows into a new store and return its manifest, one row per file.

    Each task writes one range of document ids, and task retries are idempotent. An empty text is
    stored as just the end token. Null ids sort first. Rows with duplicate ids are all stored, ordered
    by text hash. Raises ``FileExistsError`` if the location already contains a store.
    """
    folder = resolve_shared_folder(documents.sparkSession, location)
    if folder.exists("manifest"):
        raise FileExistsError(f"{location} already holds a token store")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is not None:
            path = f"ids-{TaskContext.get().partitionId():08d}.pfor"
            encoded = (
                (batch["doc_id"], encode(batch["text"]))
                for batch in chain([first_batch], batches)
            )
            size_bytes = folder.write(path, _iter_file_chunks(encoded, percentile))
            token_file = TokenFile(folder, path, size_bytes)
            yield [path], [size_bytes], [len(token_file.doc_ids)], token_file.bounds[
                -1:
            ]

    sort_keys = "doc_id", xxhash64("text")
    texts = (
        documents.select(corpus.doc_id(), corpus.text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files = map_partitions(
        texts,
        write_partition,
        "path string, size_bytes bigint, n_documents bigint, n_tokens bigint",
    )
    files = with_running_total(measured(files), [], ["path"], "n_tokens", "start")
    files.withColumn("start", col("start") - col("n_tokens")).write.parquet(
        f"{folder.uri}/manifest"
    )
    return documents.sparkSession.read.parquet(f"{folder.uri}/manifest")


def read(spark: SparkSession, location: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (its token offset in the store) and token ``ids``."""
    folder = resolve_shared_folder(spark, location)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_file = TokenFile(folder, entry["path"], entry["size_bytes"])
            _, batch_starts = np.unique(
                token_file.bounds[:-1] // _TOKENS_PER_BATCH, return_index=True
            )
            for start_doc, end_doc in zip(
                batch_starts, [*batch_starts[1:], len(token_file.doc_ids)]
            ):
                bounds = token_file.bounds[start_doc : end_doc + 1]
                ids = RaggedArray(
                    token_file.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                )
                yield token_file.doc_ids[start_doc:end_doc], entry["start"] + bounds[
                    :-1
                ], ids.to_binary()

    files = repartition_across_cores(
        spark.read.parquet(f"{folder.uri}/manifest"), "path"
    )
    return map_partitions(files, read_files, "doc_id bigint, start bigint, ids binary")


class TokenFile:
    """Reader for one store file. Document i has id ``doc_ids[i]`` and spans ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, folder: Folder, path: str, size_bytes: int) -> None:
        self._folder, self._path = folder, path
        footer = folder.read(
            path, size_bytes - _FOOTER_DTYPE.itemsize, _FOOTER_DTYPE.itemsize
        )
        if len(footer) != _FOOTER_DTYPE.itemsize or not footer.endswith(_MAGIC):
            raise ValueError(f"{path} is not a whole token file")
        num_blocks, num_documents, _ = np.frombuffer(footer, _FOOTER_DTYPE).item()
        table_start = (
            size_bytes
            - _FOOTER_DTYPE.itemsize
            - num_documents * _DOCUMENT_DTYPE.itemsize
        )
        self._index_start = table_start - (num_blocks + 1) * _BLOCK_START_DTYPE.itemsize
        doc_table = self._numbers(table_start, num_documents, _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(doc_table["doc_id"].copy(), mask=~doc_table["has_id"])
        self.bounds = np.append(0, doc_table["end"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids from ``start`` to ``end``, using the index to read only the required blocks."""
        start_block = start // pfor.BLOCK_SIZE
        end_block = -(-end // pfor.BLOCK_SIZE)
        offsets = self._numbers(
            self._index_start + start_block * _BLOCK_START_DTYPE.itemsize,
            end_block - start_block + 1,
            _BLOCK_START_DTYPE,
        )
        data = self._numbers(offsets[0], offsets[-1] - offsets[0], np.dtype(np.uint8))
        return pfor.unpack(RaggedArray(data, offsets - offsets[0]))[
            start - start_block * pfor.BLOCK_SIZE : end - start_block * pfor.BLOCK_SIZE
        ]

    def _numbers(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            self._folder.read(self._path, int(offset), int(count) * dtype.itemsize),
            dtype,
        )


def _iter_file_chunks(
    batches: Iterable[tuple[pa.Array, RaggedArray]], percentile: float
) -> Iterator[bytes]:
    """Yield a file's bytes. Blocks are streamed once full; only the index and document table are buffered to the end."""
    pending_ids = np.zeros(0, TOKEN_ID_DTYPE)
    block_sizes = []
    doc_entries = []
    total_tokens = 0

    def pack_blocks(ids: np.ndarray) -> bytes:
        blocks = pfor.pack(ids, percentile)
        block_sizes.append(np.diff(blocks.offsets))
        return blocks.values.tobytes()

    for doc_ids, ids in batches:
        columns = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
            total_tokens + ids.offsets[1:],
        )
        doc_entries.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        total_tokens += len(ids.values)
        pending_ids = np.concatenate([pending_ids, ids.values])
        full_blocks, pending_ids = np.split(
            pending_ids, [len(pending_ids) - len(pending_ids) % pfor.BLOCK_SIZE]
        )
        yield pack_blocks(full_blocks)
    yield pack_blocks(pending_ids)

    block_index = lengths_to_offsets(np.concatenate(block_sizes))
    doc_table = np.concatenate(doc_entries)
    yield block_index.astype(_BLOCK_START_DTYPE).tobytes()
    yield doc_table.tobytes()
    yield np.array(
        (len(block_index) - 1, len(doc_table), _MAGIC), _FOOTER_DTYPE
    ).tobytes()
