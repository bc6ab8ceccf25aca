"""Word n-gram hashing and probabilistic filters for bulk membership tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftright

from strongroom.llm.batches import RaggedArray, lengths_to_offsets

# SplitMix64 constants: the golden ratio increment and the two finalizer multipliers.
_BASE = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_CACHE_CHUNK_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND)
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a signed 64-bit hash of each n-gram, computed by repeatedly doubling the window size."""
    ngram_hashes = np.empty(max(len(word_hashes) - n + 1, 0), np.uint64)
    for start in range(0, len(ngram_hashes), _CACHE_CHUNK_SIZE):
        unigram_hashes = hashes = mix64(
            word_hashes[start : start + _CACHE_CHUNK_SIZE + n - 1]
        )
        width = 1
        for bit in f"{n:b}"[1:]:
            hashes = (
                hashes[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + hashes[width:]
            )
            width *= 2
            if bit == "1":
                hashes = hashes[:-1] * np.uint64(_BASE) + unigram_hashes[width:]
                width += 1
        ngram_hashes[start : start + _CACHE_CHUNK_SIZE] = mix64(hashes)
    return ngram_hashes.view(np.int64)


def is_in(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` present in ``lookup_values``, which must be non-empty."""
    sorted_lookup = np.sort(lookup_values)
    return sorted_lookup.take(sorted_lookup.searchsorted(values), mode="clip") == values


# Blocked Bloom filter: one 64-bit cell per five hashes, with each hash setting up to four bits in a single cell.
_HASHES_PER_CELL = 5
_BIT_PATTERNS = np.bitwise_or.reduce(
    np.uint64(1) << mix64(np.arange(4 << 12)).reshape(-1, 4) % np.uint64(64), axis=1
)


def build_bloom_filters(hashes: RaggedArray) -> RaggedArray:
    """Build one Bloom filter per row of 32-bit hashes, with no false negatives and about 1% false positives."""
    offsets = lengths_to_offsets(np.diff(hashes.offsets) // _HASHES_PER_CELL + 1)
    cells = np.zeros(offsets[-1], np.uint64)
    np.bitwise_or.at(cells, *_locate_bloom_bits(hashes, offsets))
    return RaggedArray(cells, offsets)


def probe_bloom_filters(hashes: RaggedArray, bloom_filters: RaggedArray) -> np.ndarray:
    """Return a boolean mask of the hashes that may be present in their row's Bloom filter."""
    cell_indices, bit_masks = _locate_bloom_bits(hashes, bloom_filters.offsets)
    return bloom_filters.values.take(cell_indices) & bit_masks == bit_masks


def _locate_bloom_bits(
    hashes: RaggedArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(hashes.offsets)
    cell_indices = np.repeat(offsets[:-1], counts) + (
        np.repeat(np.diff(offsets), counts) * hashes.values >> 32
    )
    return cell_indices, _BIT_PATTERNS.take(hashes.values & (len(_BIT_PATTERNS) - 1))


class HashFilter:
    """A broadcast bitmap of a column's hashes, with no false negatives and a size of at most ``max_bits`` bits.

    Tasks use it to prefilter rows that cannot match. An exact join must follow to remove false
    positives; if there are more hashes than bits, that join simply receives more rows.
    """

    _BITS_PER_HASH = 1024

    def __init__(self, df: DataFrame, hash_col: str, max_bits: int = 1 << 28) -> None:
        n_bits = min(
            max_bits, 1 << (max(df.count(), 1) * self._BITS_PER_HASH).bit_length()
        )
        bit_index = pmod(hash_col, lit(n_bits))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        nonzero_cells = (
            df.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit_mask)).toArrow()
        )
        bitmap = np.zeros(n_bits // 64, np.int64)
        bitmap[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
        self._bitmap = df.sparkSession.sparkContext.broadcast(bitmap)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bitmap = self._bitmap.value
        return (bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63)) & 1 == 1
