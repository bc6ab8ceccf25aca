"""Detect large, dense clusters of near-duplicates whose internal links can be counted without pairwise comparison.

If two vectors are each within half the threshold angle of a centre, they are within the threshold angle
of each other. One cosine similarity per member is therefore enough to establish every link in a cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

NO_CLUSTER = -1

# Minimum sampled members for a reliable centre. Also caps the number of centres at a fraction of the sample size.
_MIN_SAMPLED = 8
_ROWS_PER_BLOCK = 256

# Safety margin, well above the rounding error of a double-precision cosine similarity.
_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Assigns each vector to the first of ``centres``, if any, with cosine similarity of at least ``min_cosine``."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def find(
        cls, sample: np.ndarray, threshold: float, min_members: float
    ) -> DenseClusters:
        """Find clusters with at least ``min_members`` in a sample of unit vectors, densest first."""
        min_cosine = math.sqrt((1 + threshold) / 2) + _MARGIN
        min_members = max(min_members, _MIN_SAMPLED)
        neighbour_counts = np.concatenate(
            [
                (block @ sample.T >= threshold).sum(axis=1)
                for block in _split_into_blocks(sample)
            ]
        )
        centres = []
        is_unvisited = np.ones(len(sample), bool)
        for candidate in np.argsort(-neighbour_counts, kind="stable")[
            : (neighbour_counts >= min_members).sum()
        ]:
            if is_unvisited[candidate]:
                is_neighbour = sample @ sample[candidate] >= threshold
                centre = sample[is_neighbour].sum(axis=0)
                centre /= np.linalg.norm(centre)
                is_member = is_unvisited & (sample @ centre >= min_cosine)
                if is_member.sum() >= min_members:
                    centres.append(centre)
                is_unvisited &= ~(is_neighbour | is_member)
        return cls(np.reshape(centres, (-1, sample.shape[1])), min_cosine)

    def numbers(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cluster index of each unit vector, or ``NO_CLUSTER`` if it has none."""
        if not len(self.centres):
            return np.full(len(unit_vectors), NO_CLUSTER)
        membership_masks = (
            block @ self.centres.T >= self.min_cosine
            for block in _split_into_blocks(unit_vectors)
        )
        return np.concatenate(
            [
                np.where(mask.any(axis=1), mask.argmax(axis=1), NO_CLUSTER)
                for mask in membership_masks
            ]
        )


def _split_into_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, len(vectors) // _ROWS_PER_BLOCK + 1)
