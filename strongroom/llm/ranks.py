"""A byte-level BPE vocabulary of ranked tokens and the merge rules derived from them.

Each piece of text starts as single bytes. The adjacent pair that forms the lowest-ranked token is
merged, leftmost first on ties, until no adjacent pair forms a token.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from strongroom.llm.batches import RaggedArray
from strongroom.llm.tokenizer import TOKEN_ID_DTYPE

_NO_MERGE = np.iinfo(np.int32).max


class MergeRanks:
    """BPE merge table, parsed from lines containing a Base64 token and its rank. The rank is also the token id."""

    def __init__(self, vocab_bytes: bytes) -> None:
        lines = (line.split() for line in vocab_bytes.splitlines() if line.strip())
        self._ids = {b64decode(token): int(rank) for token, rank in lines}
        tokens_by_id = {rank: token for token, rank in self._ids.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [self._ids[bytes([value])] for value in range(256)], np.int32
        )
        merges = sorted(
            (self._ids[token[:split]] << 32 | self._ids[token[split:]], rank)
            for token, rank in self._ids.items()
            for split in range(1, len(token))
            if token[:split] in self._ids and token[split:] in self._ids
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T.copy()

    def spell(self, rows: Sequence[bytes]) -> list[bytes]:
        """Decode each row of token ids to bytes. Raises an error if an id is not in the vocabulary."""
        ids = RaggedArray.from_binary(pa.array(rows, pa.large_binary()), TOKEN_ID_DTYPE)
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("an id has no token")
        decoded = RaggedArray.from_binary(tokens)
        return (
            RaggedArray(decoded.values, decoded.offsets[ids.offsets])
            .to_binary()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def merge_short(self, pieces: Sequence[str]) -> np.ndarray:
        """Encode a batch of short pieces, vectorising each merge step over pieces with the same current token count."""
        data, offsets = RaggedArray.from_binary(pa.array(pieces, pa.large_string()))
        lengths = np.diff(offsets)
        results = np.full(len(pieces), b"", object)
        max_len = int(lengths.max(initial=0))
        piece_idx = np.zeros(0, np.int64)
        ids = np.zeros((0, max_len), np.int32)
        merges = np.zeros((0, max_len), np.int32)
        for width in range(max_len, 0, -1):
            new_piece_idx = np.flatnonzero(lengths == width)
            new_ids = self._byte_ids[
                data[offsets[new_piece_idx, None] + np.arange(width)]
            ]
            new_merges = np.full_like(new_ids, _NO_MERGE)
            new_merges[:, :-1] = self._merge_of(new_ids[:, :-1], new_ids[:, 1:])
            piece_idx, ids, merges = map(
                np.concatenate,
                ((piece_idx, new_piece_idx), (ids, new_ids), (merges, new_merges)),
            )

            merge_pos = merges.argmin(axis=1)
            done = merges[np.arange(len(merge_pos)), merge_pos] == _NO_MERGE
            encoded = RaggedArray(
                ids[done].astype(TOKEN_ID_DTYPE).ravel(),
                np.arange(done.sum() + 1) * width,
            )
            results[piece_idx[done]] = encoded.to_binary().to_numpy(
                zero_copy_only=False
            )
            piece_idx, (ids, merges) = piece_idx[~done], self._merge_at(
                merge_pos[~done], ids[~done], merges[~done]
            )
        return results

    def merge_long(self, piece: str) -> bytes:
        """Encode a single piece of any length using a min-heap of candidate merges."""
        data = piece.encode()
        token_ends = list(range(1, len(data) + 2))
        prev_starts = list(range(-1, len(data)))
        heap = []

        def push_candidate(start: int) -> None:
            end = token_ends[token_ends[start]]
            if (
                end <= len(data)
                and (rank := self._ids.get(data[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(len(data)):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := token_ends[start]) and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(start)
                if start:
                    push_candidate(prev_starts[start])
        return np.array(
            [
                self._ids[data[start:end]]
                for start, end in enumerate(token_ends[:-1])
                if end
            ],
            TOKEN_ID_DTYPE,
        ).tobytes()

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)

    def _merge_at(
        self, merge_pos: np.ndarray, ids: np.ndarray, merges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's token at ``merge_pos`` with the next token, then update the adjacent merge ranks."""
        rows = np.arange(len(merge_pos))
        width = ids.shape[1] - 1
        ids[rows, merge_pos] = merges[rows, merge_pos]
        keep_mask = np.arange(width + 1) != merge_pos[:, None] + 1
        ids = ids[keep_mask].reshape(len(merge_pos), width)
        merges = merges[keep_mask].reshape(len(merge_pos), width)
        for column in (np.maximum(merge_pos - 1, 0), merge_pos):
            merges[rows, column] = self._merge_of(
                ids[rows, column], ids[rows, np.minimum(column + 1, width - 1)]
            )
        merges[:, -1:] = _NO_MERGE
        return ids, merges
