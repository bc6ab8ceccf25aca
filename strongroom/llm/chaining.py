"""Chain the seeds shared by two texts and align the texts along each chain. Positions are word offsets."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

Anchor = tuple[int, int]

# Beyond its outermost seeds, an alignment may skip up to MAX_SKIP words if RESUME_WORDS matching words follow.
MAX_SKIP, RESUME_WORDS = 3, 3
_SKIPS = sorted(
    product(range(MAX_SKIP + 1), repeat=2), key=lambda skip: (max(skip), sum(skip))
)[1:]
# Number of words compared at a time when extending a long exact run.
_STRIDE = 16


class Match(NamedTuple):
    """A text span, the source span it aligns with, and the number of word edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


class _MaxFenwickTree:
    """A Fenwick tree with increase-only point updates and exclusive prefix-maximum queries in O(log n)."""

    def __init__(self, size: int, least: tuple) -> None:
        self._tree = [least] * (size + 1)
        self._least = least

    def raise_to(self, index: int, value: tuple) -> None:
        index += 1
        while index < len(self._tree) and self._tree[index] < value:
            self._tree[index] = value
            index += index & -index

    def before(self, index: int) -> tuple:
        best = self._least
        while index:
            best = max(best, self._tree[index])
            index &= index - 1
        return best


def chains(anchors: Sequence[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Partition anchors, which must be sorted by text position, into colinear chains.

    Each anchor scores ``2 * max_gap``, and the gap penalty is the number of words spanned in both texts.
    That penalty is a difference of two sums, so the best predecessor is a prefix maximum over source
    positions (Abouelhoda and Ohlebusch, 2005). Chains are extracted highest score first and break
    where the gap penalty outweighs the gain.
    """
    if anchors and all(
        0 < x - a == y - b < max_gap for (a, b), (x, y) in pairwise(anchors)
    ):
        yield list(anchors)
        return
    anchor_score = 2 * max_gap
    source_positions = sorted({source_pos for _, source_pos in anchors})
    score_tree = _MaxFenwickTree(len(source_positions), least=(0, -1))
    scores, predecessors = [], []
    for index, (text_pos, source_pos) in enumerate(anchors):
        source_rank = bisect_left(source_positions, source_pos)
        prefix_max, prev_index = score_tree.before(source_rank)
        gain = max(prefix_max - text_pos - source_pos, 0)
        scores.append(anchor_score + gain)
        predecessors.append(
            prev_index
            if gain and text_pos + source_pos - sum(anchors[prev_index]) <= anchor_score
            else None
        )
        score_tree.raise_to(source_rank, (scores[index] + text_pos + source_pos, index))

    unused = set(range(len(anchors)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    text: list,
    source: list,
    chain: Sequence[Anchor],
    min_words: int,
    min_identity: float,
) -> Iterator[Match]:
    """Yield the matches along a chain with at least ``min_words`` words and ``min_identity`` sequence identity.

    Anchors are extended into exact runs, and the gaps between runs are scored by edit distance. A span
    below the identity threshold is split at the gap with the most edits.
    """
    runs = _find_exact_runs(text, source, chain)
    if (
        not runs
        or max(run.end for run in runs) - min(run.start for run in runs) < min_words
    ):
        return
    edits = [
        _count_gap_edits(text, source, prev_run, next_run)
        for prev_run, next_run in pairwise(runs)
    ]
    pending_ranges = [(0, len(runs) - 1)]
    while pending_ranges:
        first, last = pending_ranges.pop()
        head, tail = runs[first], runs[last]
        match = Match(
            head.start,
            tail.end,
            head.source_start,
            tail.source_end,
            sum(edits[first:last]),
        )
        if match.end - match.start < min_words:
            continue
        max_length = max(match.end - match.start, match.source_end - match.source_start)
        if (max_length - match.edits) / max_length >= min_identity:
            yield match
        else:
            worst_gap = max(
                range(first, last),
                key=lambda gap: (edits[gap], -abs(2 * gap - first - last)),
            )
            pending_ranges += [(first, worst_gap), (worst_gap + 1, last)]


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the word-level Levenshtein distance, storing each DP column as two bit vectors (Myers, 1999)."""
    word_masks = {}
    for position, word in enumerate(right):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    vert_pos = column_mask = (1 << len(right)) - 1
    vert_neg = 0
    for word in left:
        match_mask = word_masks.get(word, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return len(left) + vert_pos.bit_count() - vert_neg.bit_count()


def _find_exact_runs(text: list, source: list, chain: Sequence[Anchor]) -> list[Match]:
    runs = []
    for text_pos, source_pos in chain:
        if (
            not runs or text_pos >= runs[-1].end and source_pos >= runs[-1].source_end
        ) and text[text_pos] == source[source_pos]:
            runs.append(_extend_exact_run(text, source, text_pos, source_pos))
    while runs and (
        run := _find_next_run(
            text, source, runs[-1].end, runs[-1].source_end, direction=1
        )
    ):
        runs.append(run)
    while runs and (
        run := _find_next_run(
            text, source, runs[0].start - 1, runs[0].source_start - 1, direction=-1
        )
    ):
        runs.insert(0, run)
    return runs


def _extend_exact_run(
    text: list, source: list, text_pos: int, source_pos: int
) -> Match:
    """Extend a pair of matching words in both directions to a maximal exact match."""
    shift = source_pos - text_pos
    start = text_pos
    end = text_pos
    min_start = max(0, -shift)
    max_end = min(len(text), len(source) - shift)
    while start > min_start and text[start - 1] == source[start - 1 + shift]:
        start -= 1
    while (
        end + _STRIDE <= max_end
        and text[end : end + _STRIDE] == source[end + shift : end + shift + _STRIDE]
    ):
        end += _STRIDE
    while end < max_end and text[end] == source[end + shift]:
        end += 1
    return Match(start, end, start + shift, end + shift)


def _find_next_run(
    text: list, source: list, text_pos: int, source_pos: int, direction: int
) -> Match | None:
    for text_skip, source_skip in _SKIPS:
        text_index = text_pos + direction * text_skip
        source_index = source_pos + direction * source_skip
        if (
            0 <= text_index < len(text)
            and 0 <= source_index < len(source)
            and text[text_index] == source[source_index]
        ):
            run = _extend_exact_run(text, source, text_index, source_index)
            if run.end - run.start >= RESUME_WORDS:
                return run
    return None


def _count_gap_edits(text: list, source: list, prev_run: Match, next_run: Match) -> int:
    gap = next_run.start - prev_run.end
    source_gap = next_run.source_start - prev_run.source_end
    if min(gap, source_gap) <= 0:
        return abs(gap - source_gap)
    return edit_distance(
        text[prev_run.end : next_run.start],
        source[prev_run.source_end : next_run.source_start],
    )
