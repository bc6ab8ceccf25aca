"""Generate selective join keys so that two text segments are joined only if they are likely to match.

Seeds share an origin if they have similar frequencies and first appear in the same part of the same text.
Adjacent seeds with the same origin form a phrase. Texts that share a seed also share its origin, so a copied
passage or boilerplate line produces one phrase every few words rather than one per word.

A phrase made of a segment's rarest seeds is paired with a second phrase that any new match must also contain:
one half a chain length away, or an unresolved one if the first is already matched. Frequent phrases also
co-occur by chance, and a long run of one repeated word pairs with itself. Keys for these pairs are therefore
refined with context words, at least one of which a match must share. A pair without such words joins with every
segment that contains it, and a phrase with too many neighbours to pair falls back to joining on its seeds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import ceil
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pandas as pd

from strongroom.llm.batches import find_group_offsets, lengths_to_offsets, ranges
from strongroom.llm.chaining import RESUME_WORDS
from strongroom.llm.hashing import is_in, mix64

if TYPE_CHECKING:
    from strongroom.llm.passages import SearchConfig

Keys = tuple[np.ndarray, np.ndarray]
KeyFilter = Callable[[np.ndarray], np.ndarray]

# States (matched or unresolved) of a seed that also occurs under a lower id. All other seeds have state 0.
MATCHED, IN_DOUBT = 1, 2

# Seeds below this frequency level occur in fewer than eight texts, so their keys need no context words.
FREQUENT_LEVEL = 3
# Below this frequency level (128 texts per seed), two different origins rarely co-occur by chance.
_BOILERPLATE_LEVEL = 7
_NEIGHBOUR_THRESHOLD = 128
# A segment emits context-word keys for each of its frequent pairs, unless it has more of them than this.
_PAIR_THRESHOLD = 24
# Context words are tried as keys rarest first: up to each of these relative frequencies in a batch, then with no limit.
_WORD_SHARES = 2e-5, 1e-3
_COUNTERS, _WORDS_AT_ONCE = 1 << 18, 1 << 15


@dataclass(frozen=True)
class TextLayout:
    """Texts concatenated into one array, bounded by ``starts`` and ``ends``, with gaps too wide for a chain to cross.

    For each position in ``words``, ``origins`` and ``states`` describe the seed that starts there.
    """

    words: np.ndarray
    origins: np.ndarray
    states: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of_seeds(cls, hashes: np.ndarray) -> TextLayout:
        """Build a single-text layout from seed hashes alone. Each seed is unresolved and is its own origin."""
        return cls(
            hashes,
            hashes,
            np.full(len(hashes), IN_DOUBT),
            np.array([0]),
            np.array([len(hashes)]),
        )

    @cached_property
    def _shares(self) -> np.ndarray:
        return np.bincount(self.words & _COUNTERS - 1, minlength=_COUNTERS) / max(
            len(self.words), _COUNTERS
        )

    def shares_of(self, words: np.ndarray) -> np.ndarray:
        return self._shares[words & _COUNTERS - 1]

    def around(
        self, starts: np.ndarray, ends: np.ndarray, margin: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each span by ``margin`` on both sides, clipped to the bounds of its text."""
        text_idx = self.ends.searchsorted(starts, side="right")
        return np.maximum(starts - margin, self.starts[text_idx]), np.minimum(
            ends + margin, self.ends[text_idx]
        )


class _PhrasePairs(NamedTuple):
    """Phrase pairs and their join keys. A pair that also emits context-word keys is indexed under ``key + 1``."""

    first: np.ndarray
    second: np.ndarray
    keys: np.ndarray

    def only(self, selection: np.ndarray) -> _PhrasePairs:
        return _PhrasePairs(*(column[selection] for column in self))


class Phrases:
    """The phrases of all segments at one frequency level. Join keys are returned as a Series indexed by segment."""

    def __init__(
        self,
        hashes: np.ndarray,
        rarest: np.ndarray,
        seeds: np.ndarray,
        level: int,
        config: SearchConfig,
        layout: TextLayout,
    ) -> None:
        self._hashes = hashes
        self._seeds = seeds
        self._level = level
        self._search = config
        self._layout = layout
        segments = lengths_to_offsets(np.diff(seeds) > config.max_gap)
        is_rarest = np.zeros(len(seeds), bool)
        is_rarest[seeds.searchsorted(rarest)] = True
        self._bounds = find_group_offsets(segments)
        self._offsets = find_group_offsets(
            segments, layout.origins[seeds], layout.states[seeds], is_rarest
        )
        first_idx = self._offsets[:-1]
        last_idx = self._offsets[1:] - 1
        self._stretches = segments[first_idx]
        self._origins = layout.origins[seeds[first_idx]]
        self._states = layout.states[seeds[first_idx]]
        self._low, self._high = (
            seeds[idx] + (self._stretches << 32) for idx in (first_idx, last_idx)
        )
        self._names = mix64(self._origins + np.int64(level << 32)).view(np.int64)

        # In another text, the second phrase of a pair may be shifted by up to ``max_gap`` words.
        self._reach = config.min_words + 2 * config.max_gap
        pivots = np.flatnonzero(is_rarest[first_idx])
        window_starts = self._high.searchsorted(self._low[pivots] - self._reach)
        is_dense = (
            self._low.searchsorted(self._high[pivots] + self._reach + 1) - window_starts
            > _NEIGHBOUR_THRESHOLD
        )
        self._crowded = pivots[is_dense]
        self._scattered = pivots[~is_dense]

    def held(self, key_filter: KeyFilter) -> pd.Series:
        """Return each segment's index-side join keys that pass ``key_filter``."""
        batches = (
            (phrases, keys, key_filter(keys))
            for phrases, keys in self._held(key_filter)
        )
        return self._by_stretch(
            (phrases[mask], keys[mask]) for phrases, keys, mask in batches
        )

    def sought(self) -> pd.Series:
        """Return the probe-side join keys of segments that have unresolved seeds."""
        return self._by_stretch(self._sought())

    def _held(self, key_filter: KeyFilter) -> Iterator[Keys]:
        yield self._each_seed(self._crowded)
        yield self._crowded, self._names[self._crowded]
        yield self._scattered, ~self._names[self._scattered]
        # Safe to prune: any segment that probes for a pair also probes for the hash of its first phrase.
        pivots = self._scattered[key_filter(self._names[self._scattered])]
        if not len(pivots):
            return
        pairs = self._couples(pivots, np.arange(len(self._names)), 1, self._reach)
        pairs, uses_context = self._distinct(
            side.only(key_filter(side.keys)) for side in pairs
        )
        yield pairs.first, pairs.keys + uses_context
        for chunk in self._in_parts(pairs.only(uses_context)):
            yield self._with_words(chunk, *ranges(*self._surroundings(chunk)))

    def _sought(self) -> Iterator[Keys]:
        config = self._search
        unresolved = np.flatnonzero(self._states == IN_DOUBT)
        if not len(unresolved):
            return
        half_span = ceil(config.min_span / 2)
        radius = config.min_words + config.max_gap

        def filter_nearby(
            phrases: np.ndarray, targets: np.ndarray, before: int, after: int
        ) -> np.ndarray:
            phrases = phrases[self._states[phrases] > 0]
            window_starts = self._high[targets].searchsorted(
                self._low[phrases] - before
            )
            return phrases[
                window_starts
                < self._low[targets].searchsorted(self._high[phrases] + after + 1)
            ]

        dense, pivots = (
            filter_nearby(phrases, unresolved, radius, radius)
            for phrases in (self._crowded, self._scattered)
        )
        yield self._each_seed(dense)
        yield dense, ~self._names[dense]
        yield pivots, self._names[pivots]
        is_matched = self._states[pivots] == MATCHED
        if self._level < FREQUENT_LEVEL:
            # Words reordered in a copy appear elsewhere in its source, and a match can span them.
            matched = np.flatnonzero(self._states == MATCHED)
            enclosed = filter_nearby(
                filter_nearby(unresolved, matched, config.max_gap, 0),
                matched,
                0,
                config.max_gap,
            )
            gap_pivots = filter_nearby(
                pivots[is_matched], enclosed, config.max_gap, config.max_gap
            )
            yield gap_pivots, ~self._names[gap_pivots]
        unresolved_pairs = self._couples(
            pivots[~is_matched],
            np.flatnonzero(self._states),
            half_span,
            half_span + config.max_gap,
        )
        pairs, uses_context = self._distinct(
            [
                *unresolved_pairs,
                *self._couples(pivots[is_matched], unresolved, 1, radius),
            ]
        )
        yield pairs.first, pairs.keys
        yield pairs.first[~uses_context], pairs.keys[~uses_context] + 1
        for remaining in self._in_parts(pairs.only(uses_context)):
            for max_frequency in (*_WORD_SHARES, None):
                if len(remaining.keys):
                    word_keys, remaining = self._telling_words(remaining, max_frequency)
                    yield word_keys
            yield remaining.first, remaining.keys + 1

    def _once_per_stretch(self, phrases: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the indices that deduplicate keys within each segment, ordered by segment."""
        segments = self._stretches[phrases].astype(
            np.min_scalar_type(len(self._bounds))
        )
        order = keys.argsort()
        order = order[segments[order].argsort(kind="stable")]
        return order[find_group_offsets(segments[order], keys[order])[:-1]]

    def _by_stretch(self, batches: Iterable[Keys]) -> pd.Series:
        phrases, keys = map(np.concatenate, zip(np.zeros((2, 0), np.int64), *batches))
        distinct_idx = self._once_per_stretch(phrases, keys)
        return pd.Series(keys[distinct_idx], self._stretches[phrases[distinct_idx]])

    def _each_seed(self, phrases: np.ndarray) -> Keys:
        rows, seed_idx = ranges(self._offsets[phrases], self._offsets[phrases + 1])
        return phrases[rows], self._hashes[self._seeds[seed_idx]]

    def _couples(
        self,
        pivots: np.ndarray,
        targets: np.ndarray,
        min_distance: int,
        max_distance: int,
    ) -> Iterator[_PhrasePairs]:
        """Pair ``pivots`` with the ``targets`` in the given distance range, yielding one batch per direction."""
        low = self._low[targets]
        high = self._high[targets]
        for sign, start, end in (1, min_distance, max_distance), (
            -1,
            -max_distance,
            -min_distance,
        ):
            bounds = high.searchsorted(self._low[pivots] + start), low.searchsorted(
                self._high[pivots] + end + 1
            )
            rows, target_idx = ranges(*bounds)
            first, second = pivots[rows], targets[target_idx]
            yield _PhrasePairs(
                first, second, 3 * self._names[first] + sign * self._names[second]
            )

    def _distinct(
        self, batches: Iterable[_PhrasePairs]
    ) -> tuple[_PhrasePairs, np.ndarray]:
        """Deduplicate pairs by segment and key, and flag those whose keys are refined with context words."""
        pairs = _PhrasePairs(*map(np.concatenate, zip(*batches)))
        pairs = pairs.only(self._once_per_stretch(pairs.first, pairs.keys))
        same_origin = self._names[pairs.first] == self._names[pairs.second]
        segments = self._stretches[pairs.first]
        is_frequent = self._level >= np.where(
            same_origin, FREQUENT_LEVEL, _BOILERPLATE_LEVEL
        )
        counts = np.bincount(segments[is_frequent], minlength=len(self._bounds))
        return pairs, is_frequent & (counts[segments] <= _PAIR_THRESHOLD)

    def _surroundings(self, pairs: _PhrasePairs) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the context window that an alignment of each pair's segment can cover."""
        segments = self._stretches[pairs.first]
        first = self._seeds[self._bounds[segments]]
        last = self._seeds[self._bounds[segments + 1] - 1]
        return self._layout.around(
            first, last + self._search.seed_words, self._search.min_words
        )

    def _in_parts(self, pairs: _PhrasePairs) -> Iterator[_PhrasePairs]:
        start, end = self._surroundings(pairs)
        for low, high in pairwise(
            find_group_offsets(np.cumsum(end - start) // _WORDS_AT_ONCE)
        ):
            yield pairs.only(np.arange(low, high))

    def _with_words(
        self, pairs: _PhrasePairs, rows: np.ndarray, positions: np.ndarray
    ) -> Keys:
        return pairs.first[rows], 5 * pairs.keys[rows] + self._layout.words[positions]

    def _telling_words(
        self, pairs: _PhrasePairs, max_frequency: float | None
    ) -> tuple[Keys, _PhrasePairs]:
        """Return keys for discriminating context words, and the pairs that have no such words.

        Any match through a pair must share at least one of its discriminating words. Candidates exclude the words
        of both origins, and must have a relative frequency of at most ``max_frequency`` in the batch or, if that
        is None, be nearby.
        """
        layout, config = self._layout, self._search
        rows, positions = ranges(*self._surroundings(pairs))
        words = layout.words[positions]
        origins = layout.origins[positions]
        states = layout.states[positions]
        origin_masks = [
            (origins == self._origins[phrases][rows]) & (states > 0)
            for phrases in (pairs.first, pairs.second)
        ]
        seeds = np.flatnonzero(origin_masks[0] | origin_masks[1])

        def is_near_seed(margin: int) -> np.ndarray:
            ends = np.zeros(len(rows), np.int64)
            np.maximum.at(
                ends, np.maximum(seeds - margin, 0), seeds + config.seed_words + margin
            )
            return np.maximum.accumulate(ends) > np.arange(len(rows))

        row_word_keys = words + (rows << 32)
        in_phrases = is_near_seed(0)
        eligible = (
            is_near_seed(config.max_gap)
            if max_frequency is None
            else layout.shares_of(words) <= max_frequency
        ) & ~in_phrases
        eligible[eligible] = ~is_in(row_word_keys[eligible], row_word_keys[in_phrases])
        needs_fallback = np.zeros(len(pairs.keys), bool)
        needs_fallback[
            _filter_matchable_rows(
                rows, eligible, [*origin_masks, states == IN_DOUBT], config
            )
        ] = True
        is_discriminating = eligible & ~needs_fallback[rows]
        return self._with_words(
            pairs, rows[is_discriminating], positions[is_discriminating]
        ), pairs.only(needs_fallback)


def _filter_matchable_rows(
    rows: np.ndarray,
    missing: np.ndarray,
    seed_masks: list[np.ndarray],
    config: SearchConfig,
) -> np.ndarray:
    """Return the rows that can still match through a seed from each of ``seed_masks`` without the ``missing`` words."""
    min_run = min(config.seed_words, RESUME_WORDS)
    mismatches = lengths_to_offsets(missing)

    def find_intact_runs(length: int) -> np.ndarray:
        same_row = rows[length - 1 :] == rows[: len(rows) - length + 1]
        return np.flatnonzero((mismatches[length:] == mismatches[:-length]) & same_row)

    def find_preceding(positions: np.ndarray) -> np.ndarray:
        return np.append(-1, positions)[positions.searchsorted(runs, side="right")]

    # A match starts and ends with an intact run, and cannot cross a long gap between intact runs.
    runs = find_intact_runs(min_run)
    seeds = find_intact_runs(config.seed_words)
    max_error_rate = 1 - config.min_identity
    groups = lengths_to_offsets(np.diff(runs + (rows[runs] << 32)) > config.max_gap)
    bounds = runs + min_run - config.min_words, *(
        find_preceding(seeds[mask[seeds]]) for mask in seed_masks
    )
    starts = runs.searchsorted(np.minimum.reduce(bounds), side="right") - 1
    prefix_scores = max_error_rate * runs - mismatches[runs] - groups * len(rows)
    best_scores = (
        prefix_scores
        + max_error_rate * min_run
        - np.minimum.accumulate(prefix_scores)[starts]
    )
    return rows[
        runs[(starts >= 0) & (groups[starts] == groups) & (best_scores.round(3) >= 0)]
    ]
