"""SimHash sketches that prune most dissimilar vector pairs without joining the full vectors.

Each bit records which side of a random hyperplane a vector lies on. A hyperplane separates two vectors with probability
angle / pi (Charikar, 2002), so the Hamming distance between two sketches is binomially distributed.

A sketch consists of several independent words. Each filter compares one of them, so a similar pair that one word
rejects can still be found through its other filters.
"""

import math
from itertools import accumulate

import numpy as np

SKETCH_WORDS = 4

_BITS_PER_WORD = 64
# Probability that a single word rejects a pair whose similarity is exactly at the threshold.
_FALSE_NEGATIVE_RATE = 0.01


def generate_hyperplanes(dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng(
        [seed, dimensions, SKETCH_WORDS * _BITS_PER_WORD]
    ).standard_normal((dimensions, SKETCH_WORDS * _BITS_PER_WORD))


def compute_sketches(vectors: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
    """Return a row of ``SKETCH_WORDS`` 64-bit integers for each vector."""
    return np.packbits(vectors @ hyperplanes > 0, axis=1).view(np.int64)


def max_hamming_distance(threshold: float) -> int:
    """Return the largest per-word Hamming distance to accept for a cosine similarity of ``threshold``."""
    flip_prob = math.acos(threshold) / math.pi
    pmf = (
        math.comb(_BITS_PER_WORD, k)
        * flip_prob**k
        * (1 - flip_prob) ** (_BITS_PER_WORD - k)
        for k in range(_BITS_PER_WORD + 1)
    )
    return sum(
        cumulative_prob < 1 - _FALSE_NEGATIVE_RATE
        for cumulative_prob in accumulate(pmf)
    )
