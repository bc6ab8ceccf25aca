"""Byte-level BPE implemented as a binary tree reduction.

An encoding is a list holding the token ids of each match of the split pattern. ``TreeCodec.join``
combines the encodings of two texts into the encoding of their concatenation. It is associative, with the
empty list as identity, so a text can be split anywhere and its chunks encoded in any order on any machine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate, chain, islice, pairwise
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    collect_list,
    count,
    explode,
    octet_length,
    sort_array,
    struct,
)
from tokenizers import Regex, pre_tokenizers

from strongroom.llm import corpus
from strongroom.llm.batches import Columns, map_batches, cache_per_worker
from strongroom.llm.memo import StringCache
from strongroom.llm.ranks import MergeRanks
from strongroom.llm.tokenizer import TOKEN_ID_DTYPE

Node = TypeVar("Node")

# Token ids per match. Long matches stay as text until the root so that BPE merges run on them only once.
Encoding = list[bytes | str]

# Pre-tokenization pattern used by GPT-2 and compatible vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern has no lookbehind and reads at most this many characters past the end of a match.
_LOOKAHEAD = 2
_LONG_MATCH = 32


def encode(
    documents: DataFrame,
    ranks_file: str | Path,
    leaf_size: int = 2048,
    span_chars: int = 1 << 18,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids`` without special tokens.

    Each task recursively halves its texts down to ``leaf_size`` characters. Texts longer than
    ``span_chars`` bytes are first split into spans for separate tasks, and the encoded spans are merged
    after a shuffle. Neither size affects the token ids. Null or empty texts produce no ids. Rows with a
    null or duplicate ``doc_id`` are encoded normally, and duplicate rows are preserved.

    With ``round_trip``, the result is the same as calling ``decode`` on the output, but avoids a second
    Python worker per task.
    """
    get_codec = _broadcast_codec(documents, ranks_file, leaf_size)
    result_schema = "ids binary, decoded binary" if round_trip else "ids binary"

    def build_result_columns(roots: list[Encoding]) -> Columns:
        ids = list(map(get_codec().ids, roots))
        return [ids, get_codec().decode(ids)] if round_trip else [ids]

    def encode_short_texts(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *build_result_columns(
            get_codec().encode(batch["text"].to_pylist())
        )

    def encode_spans(batch: pa.RecordBatch) -> Columns:
        return (
            batch["row_key"],
            batch["copies"],
            batch["start"],
            *_serialize_encodings(get_codec().encode(batch["span"].to_pylist())),
        )

    def merge_spans(batch: pa.RecordBatch) -> Columns:
        trees = [
            [_deserialize_encoding(span) for span in spans]
            for spans in batch["spans"].to_pylist()
        ]
        return (
            batch["doc_id"],
            batch["copies"],
            *build_result_columns(reduce_trees(trees, get_codec().join)),
        )

    def split_into_spans(batch: pa.RecordBatch) -> Columns:
        texts = zip(batch["row_key"].to_pylist(), batch["text"].to_pylist())
        spans = (
            (key, start, text[start : start + span_chars])
            for key, text in texts
            for start in range(0, len(text), span_chars)
        )
        return list(zip(*spans))

    texts = documents.select(corpus.doc_id(), corpus.text())
    is_long = octet_length("text") > span_chars
    long_texts = texts.filter(is_long).select(corpus.row_key(), "text")
    spans = map_batches(
        long_texts, split_into_spans, f"{corpus.ROW_KEY}, start bigint, span string"
    )
    spans = spans.groupBy(*spans.columns).agg(count("*").alias("copies"))
    encoded_schema = f"{corpus.ROW_KEY}, copies int, start bigint, ids array<binary>, texts array<string>"
    trees = map_batches(spans, encode_spans, encoded_schema).groupBy(
        "row_key", "copies"
    )
    trees = trees.agg(
        sort_array(collect_list(struct("start", "ids", "texts"))).alias("spans")
    )
    trees = trees.select("row_key.doc_id", "copies", "spans")
    roots = map_batches(
        trees, merge_spans, f"doc_id bigint, copies int, {result_schema}"
    )
    long_results = roots.withColumn(
        "doc_id", explode(array_repeat("doc_id", "copies"))
    ).drop("copies")
    return map_batches(
        texts.filter(~is_long), encode_short_texts, f"doc_id bigint, {result_schema}"
    ).unionByName(long_results)


def decode(
    encoded_df: DataFrame, ranks_file: str | Path, leaf_size: int = 2048
) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and ``decoded`` (empty for null ids).

    ``decoded`` is binary rather than a string because a slice of ids can end mid-character.
    """
    get_codec = _broadcast_codec(encoded_df, ranks_file, leaf_size)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.columns, get_codec().decode(
            [ids or b"" for ids in batch["ids"].to_pylist()]
        )

    return map_batches(
        encoded_df.select(corpus.doc_id(), "ids"),
        decode_batch,
        "doc_id bigint, ids binary, decoded binary",
    )


def reduce_trees(
    trees: list[list[Node]], combine: Callable[[list[tuple[Node, Node]]], list[Node]]
) -> list[Node]:
    """Reduce each list of leaves pairwise to its root, calling ``combine`` once per level across all trees."""
    while pairs := [pair for nodes in trees for pair in zip(nodes[::2], nodes[1::2])]:
        parents = iter(combine(pairs))
        trees = [
            [*islice(parents, len(nodes) // 2), *nodes[len(nodes) // 2 * 2 :]]
            for nodes in trees
        ]
    return [nodes[0] for nodes in trees]


class TreeCodec:
    """BPE encoder and decoder that runs the task-local part of the tree reduction in batches."""

    def __init__(self, ranks_data: bytes, leaf_size: int) -> None:
        self._ranks = MergeRanks(ranks_data)
        self._leaf_size = leaf_size
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        self._ids_of = StringCache(self._merge)

    def encode(self, texts: Sequence[str]) -> list[Encoding]:
        leaves = [self._halves(text, unit=1) for text in texts]
        return reduce_trees(_map_nested(self._encode_leaves, leaves), self.join)

    def decode(self, rows: Sequence[bytes]) -> list[bytes]:
        leaves = [self._halves(ids, unit=TOKEN_ID_DTYPE.itemsize) for ids in rows]
        return reduce_trees(
            _map_nested(self._ranks.spell, leaves),
            lambda pairs: [left + right for left, right in pairs],
        )

    def join(self, pairs: Sequence[tuple[Encoding, Encoding]]) -> list[Encoding]:
        """Join adjacent encodings by re-encoding a window around the boundary, doubling it until its end is stable.

        The pattern's lookahead is bounded, so appending text cannot change a match that is followed by
        two more matches. The window therefore starts two matches before the boundary. If its last two
        matches are unchanged after re-encoding, everything before them is final and they start on a match
        boundary of the right encoding. The pattern has no lookbehind, so the rest of that encoding stays valid.
        """
        joined, pending, right_window_size = {}, dict(enumerate(pairs)), 2 * _LOOKAHEAD
        while pending:
            windows = [
                left[-_LOOKAHEAD:] + right[:right_window_size]
                for left, right in pending.values()
            ]
            reencoded = self._encode_leaves(
                ["".join(texts) for texts in _map_nested(self._texts, windows)]
            )
            for (index, (left, right)), old_window, new_window in zip(
                list(pending.items()), windows, reencoded
            ):
                if (
                    right_window_size >= len(right)
                    or old_window[-_LOOKAHEAD:] == new_window[-_LOOKAHEAD:]
                ):
                    joined[index] = (
                        left[:-_LOOKAHEAD] + new_window + right[right_window_size:]
                    )
                    del pending[index]
            right_window_size *= 2
        return [joined[index] for index in range(len(pairs))]

    def ids(self, encoding: Encoding) -> bytes:
        """Concatenate the token ids of a complete encoding, first merging any deferred long matches."""
        if str in map(type, encoding):
            encoding = [
                self._ranks.merge_long(match) if type(match) is str else match
                for match in encoding
            ]
        return b"".join(encoding)

    def _halves(self, sequence: Node, unit: int) -> list[Node]:
        if len(sequence) <= self._leaf_size * unit:
            return [sequence]
        middle = len(sequence) // unit // 2 * unit
        return self._halves(sequence[:middle], unit) + self._halves(
            sequence[middle:], unit
        )

    def _encode_leaves(self, texts: Sequence[str]) -> list[Encoding]:
        return _map_nested(self._ids_of, list(map(self._matches, texts)))

    def _matches(self, text: str) -> list[str]:
        """Pre-tokenize with ``regex`` for speed, falling back to ``tokenizers`` for characters unknown to Python.

        ``regex`` uses a newer Unicode version and may treat those as letters when the tokenizer libraries do not.
        """
        if text.isascii() or "".join(text.split()).isprintable():
            return self._pattern.findall(text, concurrent=False)
        return [match for match, _ in self._splitter.pre_tokenize_str(text)]

    def _merge(self, matches: list[str]) -> Encoding:
        merged = iter(
            self._ranks.merge_short(
                [match for match in matches if len(match) <= _LONG_MATCH]
            )
        )
        return [
            next(merged) if len(match) <= _LONG_MATCH else match for match in matches
        ]

    def _texts(self, matches: Encoding) -> list[str]:
        decoded = iter(
            self._ranks.spell([match for match in matches if type(match) is bytes])
        )
        return [
            next(decoded).decode() if type(match) is bytes else match
            for match in matches
        ]


def _broadcast_codec(
    df: DataFrame, ranks_file: str | Path, leaf_size: int
) -> Callable[[], TreeCodec]:
    return cache_per_worker(
        df.sparkSession,
        partial(TreeCodec, leaf_size=leaf_size),
        Path(ranks_file).read_bytes(),
    )


def _map_nested(func: Callable[[list], list], lists: Sequence[Sequence]) -> list[list]:
    """Call ``func`` once on the flattened elements of ``lists``, then restore the original nesting."""
    results = func(list(chain.from_iterable(lists)))
    return [
        results[start:end]
        for start, end in pairwise(accumulate(map(len, lists), initial=0))
    ]


def _serialize_encodings(encodings: Sequence[Encoding]) -> list[list[list]]:
    """Serialize encodings as parallel array columns of ids and texts. Each match is non-null in exactly one."""
    return [
        [
            [match if type(match) is match_type else None for match in row]
            for row in encodings
        ]
        for match_type in (bytes, str)
    ]


def _deserialize_encoding(span: dict) -> Encoding:
    return [ids or text for ids, text in zip(span["ids"], span["texts"])]
