import sys
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from strongroom.llm import bpe
from strongroom.llm.batches import RaggedArray
from strongroom.llm.memo import ArrowWordCache, StringCache
from strongroom.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    CachingTokenizer,
    resolve_vocabulary_file,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    library_encoder,
    generate_text,
    rank_encoder,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
LONG_MATCHES = [
    "a" * 5000,
    " " * 3000 + "x",
    "-=" * 900,
    "語" * 2500,
    "7" * 999,
    generate_text(1, 300).replace(" ", ""),
]

FRAGMENTS = st.sampled_from(
    [*"'srtelvmd  \n\t.,19é語  ́Σ", "the", "'re", "'ll", "🙂", "ing" * 12]
)
TEXTS = st.lists(FRAGMENTS, max_size=40).map("".join)


@cache
def codec(leaf_size, name=RANKS_FILE):
    return bpe.TreeCodec(resolve_vocabulary_file(name).read_bytes(), leaf_size)


@cache
def wordwise(name):
    return CachingTokenizer(resolve_vocabulary_file(name).read_text(encoding="utf-8"))


def encode_to_ids(tree_codec, texts):
    return [
        np.frombuffer(tree_codec.ids(encoding), TOKEN_ID_DTYPE).tolist()
        for encoding in tree_codec.encode(texts)
    ]


@pytest.mark.parametrize("leaf_size", [1, 7])
@settings(max_examples=60, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=12))
def test_leaf_boundaries_do_not_change_token_ids(leaf_size, texts):
    assert encode_to_ids(codec(leaf_size), texts) == list(map(rank_encoder(), texts))


@settings(max_examples=100, deadline=None)
@given(TEXTS, TEXTS, TEXTS)
def test_join_is_associative_with_empty_text_as_identity(first, second, third):
    tree_codec = codec(7)
    a, b, c, abc = tree_codec.encode([first, second, third, first + second + third])
    ab, bc = tree_codec.join([(a, b), (b, c)])
    assert tree_codec.join([(ab, c), (a, bc), ([], abc), (abc, [])]) == [abc] * 4


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_windows_expand_for_matches_longer_than_leaf_size(name):
    texts = [
        *LONG_MATCHES,
        *filter(None, EDGE_CASE_TEXTS),
        generate_text(2, 3000),
        "'s" * 500,
        "''s" * 300,
    ]
    assert encode_to_ids(codec(50, name), texts) == list(map(rank_encoder(name), texts))


def test_splitting_matches_tiktoken_for_all_unicode_letters_and_digits():
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe starts a new regex match after a letter or digit, and otherwise continues the current one.
    texts = [
        "'s".join(characters[start : start + 16]) + "'s"
        for start in range(0, len(characters), 16)
    ]
    actual = encode_to_ids(codec(50), texts)
    assert not [text for text, ids in zip(texts, actual) if ids != rank_encoder()(text)]


def test_decode_rejects_out_of_vocabulary_id():
    with pytest.raises(IndexError):
        codec(7).decode([np.array([60_000], TOKEN_ID_DTYPE).tobytes()])


@pytest.mark.parametrize("at_once", [False, True])
def test_rows_round_trip_even_when_split_across_tasks(spark, at_once):
    texts = [*EDGE_CASE_TEXTS, *LONG_MATCHES, generate_text(3, 40_000)]
    long_text = generate_text(4, 900)
    rows = [
        *enumerate(texts),
        (None, long_text),
        (None, "short"),
        (50, long_text),
        (50, long_text),
        (50, long_text[::-1]),
        (4, "one"),
    ]
    encoded_df = bpe.encode(
        documents(spark, rows),
        resolve_vocabulary_file(RANKS_FILE),
        64,
        span_chars=1000,
        round_trip=at_once,
    )
    actual = (
        encoded_df
        if at_once
        else bpe.decode(encoded_df, resolve_vocabulary_file(RANKS_FILE), leaf_size=64)
    ).collect()
    expected = [
        (
            doc_id,
            np.array(rank_encoder()(text or ""), TOKEN_ID_DTYPE).tobytes(),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_handles_empty_input_and_null_token_ids(spark):
    assert bpe.encode(
        documents(spark, []), resolve_vocabulary_file(RANKS_FILE)
    ).isEmpty()
    null_ids_df = spark.createDataFrame([(1, None)], "doc_id int, ids binary")
    assert bpe.decode(null_ids_df, resolve_vocabulary_file(RANKS_FILE)).collect() == [
        (1, None, b"")
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=100, deadline=None)
@given(texts=st.lists(TEXTS | st.text(), min_size=1, max_size=8))
def test_per_word_tokenization_matches_full_text_tokenization(name, texts):
    ids = wordwise(name).encode(pa.array(texts, pa.string()))
    assert [ids.row(i).tolist() for i in range(len(texts))] == list(
        map(library_encoder(name), texts)
    )


def test_tokenizer_without_word_splitting_receives_full_text():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "New York": 1}, unk_token="?"))
    assert CachingTokenizer(tokenizer.to_str()).encode(
        pa.array(["New York"])
    ).values.tolist() == [1]


def test_string_cache_evicts_when_over_max_bytes():
    misses = []
    string_cache = StringCache(
        lambda keys: [misses.append(key) or key.upper() for key in keys], max_bytes=400
    )
    assert [string_cache(keys) for keys in (["a", "b", "a"], ["b", "c"], ["a"])] == [
        ["A", "B", "A"],
        ["B", "C"],
        ["A"],
    ]
    assert sorted(misses) == ["a", "a", "b", "c"]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.text("a\0", min_size=1, max_size=3)
            | st.text("a", min_size=22, max_size=26)
        ),
        max_size=6,
    )
)
def test_arrow_word_cache_handles_slot_collisions(batches):
    def compute(words):
        return RaggedArray.from_binary(
            pa.array(
                [f"{word[-3:]}{len(word)}" * 2 for word in words.to_pylist()],
                pa.string(),
            )
        )

    word_cache = ArrowWordCache(compute, greatest_id=255, slots=3)
    for words in (pa.array(batch, pa.string()) for batch in batches):
        assert word_cache(words) == compute(words).to_binary()
