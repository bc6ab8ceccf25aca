"""Vectorised word splitting and hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from strongroom.llm.batches import RaggedArray, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


_NOT_WHITE_SPACE = ~byte_class(WHITE_SPACE)


class Words(NamedTuple):
    """The words in a batch of texts, with each word's byte range and each text's first word index."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray

    @classmethod
    def find(
        cls, texts: RaggedArray, word_bytes: np.ndarray = _NOT_WHITE_SPACE
    ) -> Words:
        """Split each text into words, defined as maximal runs of ``word_bytes``."""
        in_word = word_bytes.take(texts.values)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            starts, ends, np.searchsorted(starts, texts.offsets), texts.values[in_word]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Each distinct word is hashed once."""
        encoded = (
            RaggedArray(self.letters, lengths_to_offsets(self.ends - self.starts))
            .to_binary()
            .dictionary_encode()
        )
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            encoded.indices.to_numpy()
        ]
