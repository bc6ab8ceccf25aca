"""Encode batches of texts as token ids using the ``tokenizers`` library.

Token ids are serialised as binary values of little-endian unsigned 32-bit integers, so Spark can
measure, slice and hash them without processing individual elements.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from strongroom.llm.batches import RaggedArray, lengths_to_offsets, cache_per_worker
from strongroom.llm.memo import ArrowWordCache
from strongroom.llm.words import byte_class

TOKEN_ID_DTYPE = np.dtype("<u4")

Encoder = Callable[[pa.Array], RaggedArray]

# Possible leading bytes of a UTF-8 control or whitespace character.
_MAY_BEGIN_SPACE = byte_class(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_IS_LETTER = byte_class(string.ascii_letters.encode())
_WORDS_PER_BATCH = 64
_PROBE_TEXT = "It's a  test: New York, 1 2\n of (the) words.\nSee example.com, or a,b.\n\nNo...\nnot!"


def resolve_vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def build_document_encoder(
    spark: SparkSession, tokenizer_file: str | Path, end_id: int
) -> Encoder:
    """Build an executor-side function that encodes each text and appends ``end_id``.

    No other special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """
    get_tokenizer = cache_per_worker(
        spark, CachingTokenizer, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> RaggedArray:
        ids, offsets = get_tokenizer().encode(texts)
        return RaggedArray(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return encode


class CachingTokenizer:
    """Tokenizer wrapper that caches token ids per word and produces the same ids as full-text encoding.

    Caching requires GPT-2 or CLIP-style pre-tokenisation. If the two methods give different ids
    for a probe text, the wrapper falls back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_words = True
        self._ids_of = ArrowWordCache(
            self._encode_each, max(self._tokenizer.get_vocab().values())
        )
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT])).values.tolist() != expected_ids:
            self._splits_at_words, self._ids_of = (
                False,
                lambda texts: self._encode_each(texts).to_binary(),
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        data, offsets = RaggedArray.from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._splits_at_words:
            is_boundary[_find_word_boundaries(data, is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = RaggedArray(data, boundaries).to_binary().dictionary_encode()
        ids = RaggedArray.from_binary(
            self._ids_of(words.dictionary.cast(pa.large_string())).take(words.indices),
            TOKEN_ID_DTYPE,
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, offsets)]
        )

    def _encode_each(self, words: pa.Array) -> RaggedArray:
        """Encode each word. Plain words (a space, then letters) are concatenated, which encodes twice as fast."""
        is_plain = pc.and_(
            pc.starts_with(words, " "),
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(words, 1)),
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self._splits_at_words
        order = np.argsort(~is_plain, kind="stable")
        plain_count = is_plain.sum()
        ordered_words = words.take(order).to_numpy(zero_copy_only=False).tolist()
        ids = array("I")
        token_counts = []
        for start in range(0, len(ordered_words), _WORDS_PER_BATCH):
            batch = ordered_words[start : start + _WORDS_PER_BATCH]
            encoded = self._encode_some(
                batch, are_plain=start + len(batch) <= plain_count
            )
            ids.extend(encoded.ids)
            token_counts += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(batch)
            ).tolist()
        ordered_ids = RaggedArray(
            np.array(ids, TOKEN_ID_DTYPE), lengths_to_offsets(token_counts)
        ).to_binary()
        return RaggedArray.from_binary(
            ordered_ids.take(np.argsort(order, kind="stable")), TOKEN_ID_DTYPE
        )

    def _encode_some(self, words: list[str], are_plain: bool) -> Encoding:
        if are_plain:
            encoded = self._tokenizer.encode("".join(words), add_special_tokens=False)
            if encoded.word_ids[-1:] == [len(words) - 1]:
                return encoded
        return self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )


def _find_word_boundaries(data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where the pre-tokenizer always splits, regardless of preceding context."""
    whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    last_whitespace = whitespace[
        ~_MAY_BEGIN_SPACE[data[whitespace + 1]] & ~is_text_start[whitespace + 1]
    ]
    line_starts = last_whitespace[data[last_whitespace] == ord("\n")] + 1
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return np.concatenate(
        [
            last_whitespace,
            line_starts,
            before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1,
        ]
    )
