"""Encode unit vectors as binary codes using iterative quantisation (ITQ; Gong and Lazebnik, CVPR 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Each rotation produces one 64-bit word of the code. The first words also serve as a short sketch.
SKETCH_WORDS = 2

_WORD_BITS = 64
_ITERATIONS = 20
_MIN_KEY_BITS = 4

# Subtracting a centre near the unit sphere would leave similar vectors pointing in very different directions.
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as a binary code, split into one ``key_bits``-bit key for each of ``tables`` hash tables.

    With high probability, sketches of sufficiently similar vectors are within Hamming distance ``radius``.
    """

    centre: np.ndarray
    rotations: np.ndarray
    tables: int
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, buckets: float, threshold: float, recall: float
    ) -> Quantiser:
        """Fit a quantiser to a sample of unit vectors, with about ``buckets`` keys per hash table.

        Uses enough tables for a pair with cosine similarity ``threshold`` to share a key with probability
        ``recall``, assuming each bit differs with probability angle / pi.
        """
        mean = sample.mean(axis=0)
        centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
        half_chord = (
            math.sqrt((1 - threshold) / 2)
            / np.linalg.norm(sample - centre, axis=1).min()
        )
        flip_prob = min(max(2 * math.asin(min(half_chord, 1)) / math.pi, 1e-3), 0.5)
        key_bits = max(round(math.log2(max(buckets, 1))), _MIN_KEY_BITS)
        num_tables = math.ceil(
            math.log(1 - recall) / math.log1p(-((1 - flip_prob) ** key_bits))
        )
        num_words = max(math.ceil(num_tables * key_bits / _WORD_BITS), SKETCH_WORDS)
        rotations = np.hstack(
            [learn_rotation(sample - centre, seed) for seed in range(num_words)]
        )
        mean_flips = SKETCH_WORDS * _WORD_BITS * flip_prob
        return cls(
            centre,
            rotations,
            num_tables,
            key_bits,
            math.ceil(mean_flips + 5 * math.sqrt(mean_flips * (1 - flip_prob))),
        )

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash table keys and the sketch words, each with one row per unit vector."""
        bits = (unit_vectors - self.centre) @ self.rotations > 0
        keys = bits[:, : self.tables * self.key_bits].reshape(
            len(bits), self.tables, self.key_bits
        )
        keys = keys @ (1 << np.arange(self.key_bits))
        return keys, np.packbits(bits[:, : SKETCH_WORDS * _WORD_BITS], axis=1).view(
            np.int64
        )


def learn_rotation(
    centred: np.ndarray, seed: int, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn an orthogonal projection to 64 dimensions that maps the vectors close to hypercube vertices.

    Starts from a random initialisation, then alternates between assigning the nearest vertices and solving
    the orthogonal Procrustes problem for them.
    """
    target = np.random.default_rng(seed).standard_normal((centred.shape[1], _WORD_BITS))
    for _ in range(iterations + 1):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        target = centred.T @ np.sign(centred @ rotation)
    return rotation


def to_unit_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Resize equal-length vectors to ``dimensions`` by zero-padding and summing chunks, then L2-normalise them."""
    padded = np.pad(
        rescale_vectors(vectors), ((0, 0), (0, -vectors.shape[1] % dimensions))
    )
    resized = padded.reshape(len(vectors), -1, dimensions).sum(axis=1)
    return resized / np.maximum(
        np.linalg.norm(resized, axis=1, keepdims=True), np.finfo(float).tiny
    )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, preserving cosines and avoiding overflow when squaring."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])
