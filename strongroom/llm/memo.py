"""Memory-bounded caches of token ids by word. Most words in a corpus are repeats."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from strongroom.llm.batches import RaggedArray, lengths_to_offsets
from strongroom.llm.hashing import mix64


class StringCache:
    """A dict-backed cache for Python strings, cleared once its estimated size exceeds ``max_bytes``."""

    _ENTRY_BYTES, _CHARACTER_BYTES = 140, 4

    def __init__(
        self, compute: Callable[[list[str]], Iterable], max_bytes: int = 96 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known, self._bytes = {}, 0

    def __call__(self, keys: Sequence[str]) -> list:
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        results = list(map(self._known.get, keys))
        misses = [i for i, value in enumerate(results) if value is None]
        if new_keys := list({keys[i] for i in misses}):
            self._known.update(zip(new_keys, self._compute(new_keys), strict=True))
            self._bytes += self._ENTRY_BYTES * len(
                new_keys
            ) + self._CHARACTER_BYTES * sum(map(len, new_keys))
        for i in misses:
            results[i] = self._known[keys[i]]
        return results


class ArrowWordCache:
    """A direct-mapped cache for Arrow arrays of non-empty words: each word hashes to exactly one slot.

    Slots store the full word, so hash collisions never cause a false hit. Words that are too long
    for a slot, or have too many token ids, are recomputed on every call.
    """

    _WORD_BYTES, _IDS = 24, 10

    def __init__(
        self,
        compute: Callable[[pa.Array], RaggedArray],
        greatest_id: int,
        slots: int = 1 << 21,
    ) -> None:
        self._compute = compute
        ids_spec = np.min_scalar_type(greatest_id), self._IDS
        self._table = np.zeros(
            slots,
            [
                ("word", np.uint64, self._WORD_BYTES // 8),
                ("ids", *ids_spec),
                ("count", np.uint32),
            ],
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as binary, using the dtype that ``compute`` returns."""
        word_bytes = RaggedArray.from_binary(words)
        lengths = np.diff(word_bytes.offsets)
        keys = _pad_or_truncate(word_bytes, self._WORD_BYTES)
        keys[:, -1] = np.minimum(lengths, self._WORD_BYTES)
        keys = keys.view(np.uint64)
        slots = mix64(mix64(mix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2]) % len(
            self._table
        )
        entries = self._table.take(slots.astype(np.intp))
        is_hit = (entries["word"] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        computed = self._compute(words.take(misses))
        updates = np.zeros(len(misses), self._table.dtype)
        updates["word"], updates["ids"], updates["count"] = (
            keys[misses],
            _pad_or_truncate(computed, self._IDS),
            np.diff(computed.offsets),
        )
        is_cacheable = (lengths[misses] < self._WORD_BYTES) & (
            updates["count"] <= self._IDS
        )
        self._table.put(
            slots[misses[is_cacheable]].astype(np.intp), updates[is_cacheable]
        )

        counts = entries["count"][hits]
        cached = entries["ids"][hits][np.arange(self._IDS) < counts[:, None]].astype(
            computed.values.dtype
        )
        results = pa.concat_arrays(
            [
                RaggedArray(cached, lengths_to_offsets(counts)).to_binary(),
                computed.to_binary(),
            ]
        )
        return results.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))


def _pad_or_truncate(rows: RaggedArray, width: int) -> np.ndarray:
    """Truncate or zero-pad each row to ``width``."""
    windows = sliding_window_view(np.pad(rows.values, (0, width)), width)
    return windows[rows.offsets[:-1]] * (
        np.arange(width) < np.diff(rows.offsets)[:, None]
    )
