from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm import packing
from strongroom.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    build_document_encoder,
    resolve_vocabulary_file,
)
from strongroom.session import checkpoint_folder
from tests.llm.support import EDGE_CASE_TEXTS, documents, library_encoder, generate_text

TOKENIZER, END = "byte_bpe_50k.json", 2


def reference_fill_levels(lengths, capacity):
    """Return sorted fill levels from best-fit decreasing packing, scanning all sequences for each piece."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def check_contiguous_and_get_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert fills[sequence_id] == offset
        fills[sequence_id] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(1, 31), st.integers(1, 25)),
    st.sampled_from([31, 32, 70]),
)
def test_histogram_packing_plan_matches_reference(counts, capacity):
    placements, ranks = [], defaultdict(list)
    for (
        length,
        first_rank,
        count,
        per_sequence,
        first_sequence,
        offset,
    ) in packing.best_fit_decreasing(counts, capacity):
        ranks[length] += range(first_rank, first_rank + count)
        placements += [
            (
                first_sequence + i // per_sequence,
                offset + i % per_sequence * length,
                length,
            )
            for i in range(count)
        ]
    assert ranks == {length: list(range(count)) for length, count in counts.items()}
    assert check_contiguous_and_get_fills(placements) == reference_fill_levels(
        Counter(counts).elements(), capacity
    )


def test_packs_all_token_ids_from_all_rows(spark, many_tasks):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (62, 63, 64, 127)),
        generate_text(0, 9000),
        *["same length"] * 150,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (4, "one"),
        *((500 + seed, generate_text(seed, seed)) for seed in range(40)),
    ]
    pieces_df = packing.split_into_pieces(
        documents(spark, rows),
        build_document_encoder(spark, resolve_vocabulary_file(TOKENIZER), END),
        64,
    )
    packed_df = packing.pack(
        pieces_df.selectExpr("*", "'mine' AS rank", "-1 AS offset"), 64
    )
    actual = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        ids = np.array([*library_encoder(TOKENIZER)(text), END], TOKEN_ID_DTYPE)
        ends = range(len(ids), 0, -64)[::-1]
        expected += [
            (doc_id, piece, max(end - 64, 0), ids[:end][-64:].tobytes())
            for piece, end in enumerate(ends)
        ]
    assert Counter(
        (row.doc_id, row.piece, row.start, row.ids) for row in actual
    ) == Counter(expected)
    assert {row.rank for row in actual} == {"mine"}
    fills = check_contiguous_and_get_fills(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fills == reference_fill_levels([len(ids) // 4 for *_, ids in expected], 64)

    sequences = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_token_ids_are_checkpointed_only_once(spark):
    rng = np.random.default_rng(0)
    rows = [(doc_id, 0, 1000, rng.bytes(4000)) for doc_id in range(500)]
    checkpoint_dir = Path(checkpoint_folder(spark).removeprefix("file:"))
    existing_dirs = set(checkpoint_dir.iterdir())
    packed_df = packing.pack(
        spark.createDataFrame(rows, "doc_id int, piece int, length int, ids binary")
    )
    bytes_written = sum(
        path.stat().st_size
        for folder in set(checkpoint_dir.iterdir()) - existing_dirs
        for path in folder.iterdir()
    )
    assert bytes_written < 1.5 * 500 * 4000
    assert sorted(row[:4] for row in packed_df.collect()) == rows


def test_empty_input_produces_no_sequences(spark):
    encode = build_document_encoder(spark, resolve_vocabulary_file(TOKENIZER), END)
    assert packing.pack(
        packing.split_into_pieces(documents(spark, []), encode)
    ).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)],
        "doc_id int, piece int, length int",
    )
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(pieces_df, capacity=8)
