from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm import pfor, token_store
from strongroom.llm.token_counts import count_tokens
from strongroom.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    build_document_encoder,
    resolve_vocabulary_file,
)
from strongroom.sources.folder import Folder
from tests.llm.support import EDGE_CASE_TEXTS, documents, library_encoder, generate_text

TOKENIZER, END = "word_bpe_49k.json", 1


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=90),
    st.integers(1, 5),
    st.integers(0, 100),
)
def test_blocks_round_trip(values, repeats, percentile):
    ids = np.array(values * repeats, TOKEN_ID_DTYPE)
    assert pfor.unpack(pfor.pack(ids, percentile))[: len(ids)].tolist() == ids.tolist()


def test_every_bit_width_round_trips():
    ids = np.concatenate(
        [
            np.random.default_rng(width).integers(0, 1 << width, pfor.BLOCK_SIZE)
            for width in range(33)
        ]
    )
    blocks = pfor.pack(ids, 100)
    assert np.diff(blocks.offsets).tolist() == [7 + 16 * width for width in range(33)]
    assert pfor.unpack(blocks).tolist() == ids.tolist()


@pytest.mark.parametrize("outlier, size", [(7000, 2), (50_000, 3), (2**32 - 1, 5)])
def test_encodes_outliers_as_exceptions_without_increasing_bit_width(outlier, size):
    ids = 5000 + np.arange(pfor.BLOCK_SIZE) % 8
    ids[[3, 77]] = outlier
    data = pfor.pack(ids, 90).values
    assert data[: pfor.HEADER_DTYPE.itemsize].view(pfor.HEADER_DTYPE).item() == (
        5000,
        3,
        2,
        size,
    )
    assert len(data) == 7 + 48 + 2 * size


def test_store_round_trips_all_rows_in_doc_id_order(spark, many_tasks, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000) * 10,
        *(generate_text(seed, seed * 7) for seed in range(60)),
    ]
    rows = [(50 - 3 * i, text) for i, text in enumerate(texts)] + [
        (None, "no id"),
        *[(5, "twice")] * 2,
    ]
    encode = build_document_encoder(spark, resolve_vocabulary_file(TOKENIZER), END)
    manifest = (
        token_store.write(documents(spark, rows), encode, str(tmp_path))
        .orderBy("start")
        .collect()
    )
    stored = token_store.read(spark, str(tmp_path)).orderBy("start").collect()

    expected = [
        (
            doc_id,
            np.array(
                [*library_encoder(TOKENIZER)(text), END], TOKEN_ID_DTYPE
            ).tobytes(),
        )
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, row.ids) for row in stored) == Counter(expected)
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([len(row.ids) // 4 for row in stored])[:-1],
    ]

    stream = np.frombuffer(b"".join(row.ids for row in stored), TOKEN_ID_DTYPE)
    entry = manifest[2]
    token_slice = token_store.TokenFile(
        Folder(str(tmp_path)), entry.path, entry.size_bytes
    ).ids(200, 700)
    assert (
        token_slice.tolist() == stream[entry.start + 200 : entry.start + 700].tolist()
    )
    with pytest.raises(ValueError, match="not a whole"):
        token_store.TokenFile(Folder(str(tmp_path)), entry.path, entry.size_bytes - 1)
    with pytest.raises(FileExistsError):
        token_store.write(documents(spark, rows), encode, str(tmp_path))


def test_empty_input_creates_empty_store(spark, tmp_path):
    token_store.write(
        documents(spark, []),
        build_document_encoder(spark, resolve_vocabulary_file(TOKENIZER), END),
        str(tmp_path),
    )
    assert token_store.read(spark, str(tmp_path)).isEmpty()


def make_file_listing(spark, folder, contents, extra=()):
    rows = [
        (f"{i:03d}.bin", folder.write(f"{i:03d}.bin", data))
        for i, data in enumerate(contents)
    ]
    df = spark.createDataFrame(
        [*rows, *rows[:1], *extra], "path string, size_bytes bigint"
    )
    return df.selectExpr("*", "1 AS block", "2 AS reach")


@pytest.mark.parametrize("dtype, tail", [("<u2", 0), ("<u4", 45)])
def test_counts_tokens_in_documents_spanning_blocks_and_files(
    spark, many_tasks, tmp_path, dtype, tail
):
    # Adjacent token IDs 256 and 0 contain the separator's byte pattern, but not aligned to a token boundary.
    lengths = [
        1,
        1,
        14,
        16,
        17,
        3000,
        *np.random.default_rng(0).integers(1, 60, 100).tolist(),
    ]
    stream = [
        token for length in lengths for token in [*np.resize([256, 0], length - 1), END]
    ] + [9] * tail
    parts = np.split(np.array(stream, dtype), [32, 32, 700, 701, 4000])
    folder = Folder(str(tmp_path))
    files_df = make_file_listing(
        spark,
        folder,
        [part.tobytes() for part in parts],
        extra=[(None, 4), ("unknown", None)],
    )

    actual = (
        count_tokens(files_df, folder, END, dtype, block_tokens=16, blocks_per_group=5)
        .orderBy("ordinal")
        .collect()
    )
    counts = lengths + [tail] * bool(tail)
    assert actual == [
        (ordinal, sum(counts[:ordinal]), count, ordinal < len(lengths))
        for ordinal, count in enumerate(counts)
    ]


def test_count_tokens_handles_empty_file_and_rejects_truncated_token_id(
    spark, tmp_path
):
    folder = Folder(str(tmp_path))
    assert count_tokens(make_file_listing(spark, folder, [b""]), folder, END).isEmpty()
    with pytest.raises(ValueError, match="001.bin ends within an id"):
        count_tokens(make_file_listing(spark, folder, [b"", b"abc"]), folder, END)
