"""Utilities for running NumPy on size-bounded Arrow batches and working with ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strongroom import session

Built = TypeVar("Built")
Columns = Sequence[Any]

SPARK_CONF = {
    # The intermediate arrays for a batch of texts take roughly 30x the size of the batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    # Each step materializes its result, so shuffle files can be removed without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

PACKED_BUCKET_SCHEMA = "bucket bigint, records binary"

_MAX_CELLS_PER_BATCH = 1 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings, plus those that limit the corpus operators' memory and disk usage."""
    for name, value in SPARK_CONF.items():
        spark.conf.set(name, value)
    return session.configure(spark)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns as lists, NumPy arrays or Arrow arrays."""
    configure(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(column: Any, data_type: pa.DataType) -> pa.Array:
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(
                    list(map(to_arrow_array, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``. The columns it returns must match ``schema``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter that lazily calls ``factory(source)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each ``[start, end)`` range, returning flat arrays of range indices and values."""
    offsets = lengths_to_offsets(ends - starts)
    range_indices = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: Any = np.uint8) -> RaggedArray:
        """View a non-null string or binary column as rows of ``dtype`` values."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def locate(self, flat_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert indices into ``values`` to row indices and positions within those rows."""
        row_indices = np.searchsorted(self.offsets, flat_indices, side="right") - 1
        return row_indices, flat_indices - self.offsets[row_indices]


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and row offsets of a non-null list column."""
    return lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())


def find_group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the groups of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> Columns:
    """Pack small records into one ``PACKED_BUCKET_SCHEMA`` row per bucket.

    Spark shuffles packed rows much faster than one row per record.
    """
    order = buckets.astype(np.min_scalar_type(buckets.max(initial=0))).argsort(
        kind="stable"
    )
    offsets = find_group_offsets(buckets[order])
    return (
        buckets[order[offsets[:-1]]],
        RaggedArray(records.take(order), offsets).to_binary(),
    )


def collect_records(df: DataFrame, *key_columns: str) -> DataFrame:
    """Group by ``key_columns`` and collect each group's ``records`` into a list."""
    return (
        df.repartition(*key_columns)
        .groupBy(*key_columns)
        .agg(collect_list("records").alias("records"))
    )


def unpack_records(batch: pa.RecordBatch, dtype: np.dtype) -> RaggedArray:
    """Unpack each row of a ``collect_records`` batch. Record order within a row is not guaranteed."""
    chunks, offsets = flatten(batch["records"])
    records = RaggedArray.from_binary(chunks, dtype)
    return RaggedArray(records.values, records.offsets[offsets])


def map_buckets(
    df: DataFrame, dtype: np.dtype, func: Callable[[np.ndarray], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to the records of each bucket from ``pack_by_bucket``, producing the columns of ``schema``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(
                func, map(unpack_records(batch, dtype).row, range(batch.num_rows))
            )

    return map_partitions(collect_records(df, "bucket"), process_partition, schema)


def stack_rows_by_length(
    offsets: np.ndarray, group_ids: np.ndarray | int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch rows with the same length and group id for vectorized pairwise comparison.

    Yields the row indices and a matrix of element indices with one row per input row. Batches are
    sized to leave room for a square matrix per row.
    """
    lengths = np.diff(offsets)
    shape_keys = group_ids * (lengths.max() + 1) + lengths
    for shape_key in np.unique(shape_keys):
        row_indices = np.flatnonzero(shape_keys == shape_key)
        length = int(lengths[row_indices[0]])
        batch_size = max(1, _MAX_CELLS_PER_BATCH // length**2)
        for start in range(0, len(row_indices), batch_size):
            batch_rows = row_indices[start : start + batch_size]
            yield batch_rows, offsets[batch_rows, None] + np.arange(length)
