"""Use 64-bit context fingerprints to check on which sides of a shared seed an alignment could be extended.

Extending an alignment past its outermost seeds requires a short run of matching words near the seed.
Equal words have equal hash bits, so the check can give false positives but never false negatives.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not, col, shiftleft, shiftright

from strongroom.llm.chaining import MAX_SKIP, RESUME_WORDS

BEFORE, AFTER = 1, 2

# A run that extends an alignment lies within this many words outside and inside the seed boundary.
_OUTSIDE = MAX_SKIP + RESUME_WORDS
_INSIDE = RESUME_WORDS - 1
_WORDS_PER_SIDE = _OUTSIDE + _INSIDE
_BITS_PER_WORD = 32 // _WORDS_PER_SIDE
_RUN_STARTS = sum(1 << _BITS_PER_WORD * word for word in range(_OUTSIDE))


def compute_fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, seed_words: int
) -> np.ndarray:
    """Fingerprint the seeds at ``starts`` by packing the low bits of the word hashes around both ends of each."""
    bits = np.pad(word_hashes & (1 << _BITS_PER_WORD) - 1, _WORDS_PER_SIDE).astype(
        np.uint32, copy=False
    )
    windows = sum(
        bits[word : word - _WORDS_PER_SIDE] << _BITS_PER_WORD * word
        for word in range(_WORDS_PER_SIDE)
    )
    before, after = (
        windows[starts + _WORDS_PER_SIDE + offset].astype(np.int64)
        for offset in (-_OUTSIDE, seed_words - _INSIDE)
    )
    return before | after << _BITS_PER_WORD * _WORDS_PER_SIDE


def matching_sides(fingerprint_column: str, source_column: str) -> Column:
    """Return a ``BEFORE``/``AFTER`` bitmask of the sides on which two fingerprint columns share a matching run."""

    def compute_mismatch_mask(skip: int) -> Column:
        shifted = (
            shiftleft(source_column, _BITS_PER_WORD * skip)
            if skip > 0
            else shiftright(source_column, -_BITS_PER_WORD * skip)
        )
        bits = col(fingerprint_column).bitwiseXOR(shifted)
        width = 1
        while step := min(width, _BITS_PER_WORD * RESUME_WORDS - width):
            bits = bits.bitwiseOR(shiftright(bits, step))
            width = width + step
        return bits

    mismatch_masks = map(compute_mismatch_mask, range(-MAX_SKIP, MAX_SKIP + 1))
    match_mask = bitwise_not(
        reduce(lambda acc, mask: acc.bitwiseAND(mask), mismatch_masks)
    )
    before, after = (
        (match_mask.bitwiseAND(_RUN_STARTS << shift) != 0).cast("int")
        for shift in (0, _BITS_PER_WORD * _WORDS_PER_SIDE)
    )
    return before * BEFORE + after * AFTER


def matching_sides_numpy(fingerprints: np.ndarray, source: np.ndarray) -> np.ndarray:
    """NumPy equivalent of ``matching_sides`` for fingerprints already in a task's memory."""
    mismatch_mask = np.full(len(fingerprints), -1)
    for skip in range(-MAX_SKIP, MAX_SKIP + 1):
        bits = fingerprints ^ (
            source << _BITS_PER_WORD * skip
            if skip > 0
            else source >> -_BITS_PER_WORD * skip
        )
        width = 1
        while step := min(width, _BITS_PER_WORD * RESUME_WORDS - width):
            bits |= bits >> step
            width += step
        mismatch_mask &= bits
    before, after = (
        ~mismatch_mask & _RUN_STARTS << shift != 0
        for shift in (0, _BITS_PER_WORD * _WORDS_PER_SIDE)
    )
    return before * BEFORE + after * AFTER
