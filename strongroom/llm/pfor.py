"""Patched frame-of-reference (PFOR) block compression (Zukowski et al., ICDE 2006).

Each block stores 128 token ids as deltas from the block minimum::

    min id (4 bytes) | bit width (1) | exception count (1) | exception size (1) | 128 * width bits | exceptions

The bit width is chosen to fit a given percentile of the deltas. A wider delta keeps its low bits in
the packed array and adds an exception: one byte for its position, followed by its high bits in the
fewest bytes that fit the block's largest exception.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from strongroom.llm.batches import RaggedArray, lengths_to_offsets
from strongroom.llm.tokenizer import TOKEN_ID_DTYPE

BLOCK_SIZE = 128

HEADER_DTYPE = np.dtype(
    [
        ("least", TOKEN_ID_DTYPE),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high_bits", TOKEN_ID_DTYPE)])


def pack(ids: np.ndarray, percentile: float) -> RaggedArray:
    """Compress token ids into one row of bytes per block. A partial last block is padded with its minimum id."""
    if remainder := len(ids) % BLOCK_SIZE:
        ids = np.concatenate(
            [ids, np.full(BLOCK_SIZE - remainder, ids[-remainder:].min())]
        )
    blocks = ids.astype(TOKEN_ID_DTYPE, copy=False).reshape(-1, BLOCK_SIZE)
    min_ids = blocks.min(axis=1)
    deltas = blocks - min_ids[:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    widths = _bit_lengths(np.partition(deltas, rank, axis=1)[:, rank])
    high_bits = deltas >> widths[:, None].astype(TOKEN_ID_DTYPE)
    block_idx, positions = np.nonzero(high_bits)

    sizes = 1 + (_bit_lengths(high_bits.max(axis=1)) + 7) // 8
    headers = np.rec.fromarrays(
        [min_ids, widths, np.bincount(block_idx, minlength=len(blocks)), sizes],
        dtype=HEADER_DTYPE,
    )
    offsets = lengths_to_offsets(_fixed_bytes(headers) + sizes * headers["exceptions"])
    data = np.zeros(offsets[-1], np.uint8)
    _scatter_bytes(data, offsets[:-1], headers)
    exceptions = np.asarray(
        np.rec.fromarrays(
            [positions, high_bits[block_idx, positions]], dtype=_EXCEPTION_DTYPE
        )
    )
    for size, mask, starts in _group_exceptions_by_size(headers, offsets):
        _scatter_bytes(
            data,
            starts,
            exceptions.view(np.uint8).reshape(len(exceptions), -1)[mask, :size],
        )
    for width in np.unique(widths[widths > 0]):
        mask = np.flatnonzero(widths == width)
        bits = np.unpackbits(
            deltas[mask].view(np.uint8).reshape(-1, 4),
            axis=1,
            count=width,
            bitorder="little",
        )
        _scatter_bytes(
            data,
            offsets[mask] + HEADER_DTYPE.itemsize,
            np.packbits(bits, bitorder="little"),
        )
    return RaggedArray(data, offsets)


def unpack(blocks: RaggedArray) -> np.ndarray:
    """Decompress consecutive blocks into a flat array with 128 token ids per block."""
    data, offsets = blocks
    headers = _gather_bytes(data, offsets[:-1], HEADER_DTYPE.itemsize).view(
        HEADER_DTYPE
    )
    deltas = np.zeros((len(headers), BLOCK_SIZE), TOKEN_ID_DTYPE)
    for width in map(int, np.unique(headers["width"][headers["width"] > 0])):
        rows = np.flatnonzero(headers["width"] == width)
        packed = _gather_bytes(
            data, offsets[rows] + HEADER_DTYPE.itemsize, BLOCK_SIZE * width // 8
        )
        bits = np.zeros((len(rows) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        deltas[rows] = (
            np.packbits(bits, bitorder="little")
            .view(TOKEN_ID_DTYPE)
            .reshape(-1, BLOCK_SIZE)
        )
    block_idx = np.repeat(np.arange(len(headers)), headers["exceptions"])
    exceptions = np.zeros(len(block_idx), _EXCEPTION_DTYPE)
    for size, rows, starts in _group_exceptions_by_size(headers, offsets):
        exceptions.view(np.uint8).reshape(len(block_idx), -1)[rows, :size] = (
            _gather_bytes(data, starts, size).reshape(-1, size)
        )
    deltas[block_idx, exceptions["place"]] |= (
        exceptions["high_bits"] << headers["width"][block_idx]
    )
    return (deltas + headers["least"][:, None]).ravel()


def _fixed_bytes(headers: np.ndarray) -> np.ndarray:
    return HEADER_DTYPE.itemsize + BLOCK_SIZE // 8 * headers["width"].astype(int)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1]


def _group_exceptions_by_size(
    headers: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each exception size, a mask selecting the exceptions of that size, and their byte offsets."""
    blocks = np.repeat(np.arange(len(headers)), headers["exceptions"])
    ordinals = (
        np.arange(len(blocks)) - lengths_to_offsets(headers["exceptions"])[blocks]
    )
    sizes = headers["exception_bytes"][blocks]
    starts = offsets[blocks] + _fixed_bytes(headers)[blocks] + ordinals * sizes
    for size in np.unique(sizes).tolist():
        yield size, sizes == size, starts[sizes == size]


def _scatter_bytes(data: np.ndarray, starts: np.ndarray, records: np.ndarray) -> None:
    """Split ``records`` into equal-sized byte chunks and write one to ``data`` at each start offset."""
    if len(starts):
        chunks = np.asarray(records).view(np.uint8).reshape(len(starts), -1)
        sliding_window_view(data, chunks.shape[1], writeable=True)[starts] = chunks


def _gather_bytes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    return sliding_window_view(data, size)[starts].ravel() if len(starts) else data[:0]
