"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Best-fit decreasing depends only on lengths, so the packing plan is computed from a histogram of
piece lengths aggregated in Spark. Each piece is then assigned a position by its rank among pieces
of the same length. The result matches a single sequential pass over the whole corpus, while the
plan's size depends only on the sequence length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from strongroom.llm import corpus
from strongroom.llm.batches import Columns, RaggedArray, map_batches, lengths_to_offsets
from strongroom.llm.tokenizer import Encoder
from strongroom.operators.ordered import with_running_total
from strongroom.session import measured


class Placement(NamedTuple):
    """An assignment of ``count`` equal-length pieces to consecutive sequences.

    Every sequence receives ``each`` pieces, starting at token position ``offset``.
    """

    length: int
    first_rank: int
    count: int
    each: int
    first_sequence: int
    offset: int


def split_into_pieces(
    documents: DataFrame, encode: Encoder, capacity: int = 1024
) -> DataFrame:
    """Tokenize each row and return its pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split. The first piece holds the remainder and
    all others are full. An empty text yields one piece containing the end-of-text token. Rows with
    null or duplicate ids are treated as separate documents.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = encode(batch["text"])
        token_counts = np.diff(token_ids.offsets)
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        )
        ends = (
            token_counts[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        pieces = RaggedArray(token_ids.values, lengths_to_offsets(lengths)).to_binary()
        return (
            batch["doc_id"].take(doc_indices),
            piece_indices,
            ends - lengths,
            lengths,
            pieces,
        )

    texts = documents.select(corpus.doc_id(), corpus.text())
    return map_batches(
        texts,
        split_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add zero-based, contiguous ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are placed in ``doc_id``, ``piece`` order. Existing ``sequence_id`` and
    ``offset`` columns are overwritten. Raises ``ValueError`` if a length is null, non-positive or
    greater than ``capacity``. Ranking uses only the three required columns; payload columns, such as
    token ids, are materialized once and shuffled at most once.
    """
    row_id = monotonically_increasing_id().alias("number")
    materialized_df = measured(
        pieces.select("length", "doc_id", "piece", row_id, struct("*").alias("row"))
    )
    keys_df = materialized_df.drop("row").withColumn("one", lit(1))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(keys_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    plan_schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan_df = keys_df.sparkSession.createDataFrame(
        list(best_fit_decreasing(length_counts, capacity)), plan_schema
    )

    relative_rank = col("rank") - 1 - col("first_rank")
    ranked_df = with_running_total(
        keys_df, ["length"], ["doc_id", "piece"], "one", "rank"
    )
    assigned_df = ranked_df.join(broadcast(plan_df), "length").filter(
        (relative_rank >= 0) & (relative_rank < col("count"))
    )
    assigned_df = materialized_df.select("number", "row").join(assigned_df, "number")
    row = col("row").withField(
        "sequence_id",
        col("first_sequence") + call_function("div", relative_rank, col("each")),
    )
    row = row.withField(
        "offset", col("offset") + relative_rank % col("each") * col("length")
    )
    return assigned_df.select(row.alias("row")).select("row.*")


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign ``length_counts[length]`` pieces of each length, longest first, to their best-fit sequences.

    Consecutive sequences with the same layout are processed as one run. The best-fit sequence remains
    the best fit until it cannot hold another piece of that length, so it takes several in one step.
    Each length adds at most two runs, and a run holds fewer than sqrt(2 * capacity) distinct lengths,
    which bounds the number of placements.
    """
    open_sequences = _OpenSequences(capacity)
    open_sequences.add(capacity, range(sum(length_counts.values())))
    for length in sorted(length_counts, reverse=True):
        n_placed = 0
        while n_remaining := length_counts[length] - n_placed:
            free_space, run = open_sequences.take_tightest(length)
            n_per_sequence = min(free_space // length, n_remaining)
            n_sequences = min(len(run), n_remaining // n_per_sequence)
            yield Placement(
                length,
                n_placed,
                n_sequences * n_per_sequence,
                n_per_sequence,
                run.start,
                capacity - free_space,
            )
            open_sequences.add(free_space, run[n_sequences:])
            open_sequences.add(free_space - n_per_sequence * length, run[:n_sequences])
            n_placed += n_sequences * n_per_sequence


class _OpenSequences:
    """Runs of sequences indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, run: range) -> None:
        if run:
            self._runs[free_space].append(run)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        run = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, run

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )
