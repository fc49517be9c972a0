"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product is at least the cap height. Similar vectors
share many filters, while unrelated vectors share almost none.

A product code splits a randomly rotated space into blocks and samples a few hundred codewords in each. Every
combination of one codeword per block is a filter. This gives millions of filters, but list decoding finds the ones
a vector passes without scanning the rest.

Larger datasets use more and narrower caps, which keeps the number of random collisions per filter low.
"""

import math

import numpy as np

_DEFAULT_BLOCKS = 3
_MIN_BLOCK_DIMENSIONS = 8
_MAX_CODEWORDS = 512
# Average number of filters that a vector passes per code.
_FILTERS_PER_CODE = 3
# Caps are narrowed until, on average, at most this many unrelated vectors pass each filter.
_EXPECTED_RANDOM_COLLISIONS = 4
# Lower bound on the probability that a code with the widest caps finds a pair at the threshold.
_WIDE_CHANCE = 0.25
_CALIBRATION_PAIRS = 2000


class CapFilters:
    """Filters from several independent product codes, generated deterministically from the arguments.

    Caps are as small as possible while two vectors with cosine similarity ``threshold`` still share about a third of
    their filters. Each code then independently finds such a pair with a probability of at least 0.25.

    If ``population`` would cause too many collisions, the caps are narrowed and the number of codes is raised above
    ``codes`` to maintain the same recall.
    """

    def __init__(
        self,
        dimensions: int,
        threshold: float,
        codes: int,
        seed: int,
        population: int = 0,
    ):
        angles = np.linspace(0, math.pi, 20_001)[1:]
        areas = np.cumsum(np.sin(angles) ** max(dimensions - 2, 0))
        areas /= areas[-1]

        def estimate_filter_count(radius: float) -> float:
            return _FILTERS_PER_CODE / max(np.interp(radius, angles, areas), 1e-30)

        angle = math.acos(threshold)
        max_blocks = max(dimensions // _MIN_BLOCK_DIMENSIONS, 1)
        num_blocks = min(max_blocks, _DEFAULT_BLOCKS)
        min_filters = min(
            estimate_filter_count(
                math.atan(math.sqrt(dimensions + 2) * math.tan(angle / 2))
            ),
            _MAX_CODEWORDS**num_blocks,
        )
        # In a cap no wider than the threshold angle, collisions are true matches, so narrower caps only lose recall.
        target_filters = max(
            min_filters,
            min(
                _FILTERS_PER_CODE * population / _EXPECTED_RANDOM_COLLISIONS,
                estimate_filter_count(angle),
            ),
        )
        while num_blocks < max_blocks and _MAX_CODEWORDS**num_blocks < target_filters:
            num_blocks += 1
        self._words = min(math.ceil(target_filters ** (1 / num_blocks)), _MAX_CODEWORDS)
        self.height = math.cos(
            np.interp(_FILTERS_PER_CODE / self._words**num_blocks, areas, angles)
        )

        rng = np.random.default_rng([seed, dimensions])
        self.codes = [
            self._draw_code(rng, dimensions, num_blocks) for _ in range(codes)
        ]
        if target_filters > min_filters:
            recall_per_code = min(
                self._chance_to_find(np.random.default_rng(seed), dimensions, angle),
                _WIDE_CHANCE,
            )
            required_codes = math.ceil(
                codes * (math.log1p(-_WIDE_CHANCE) / math.log1p(-recall_per_code))
            )
            self.codes += [
                self._draw_code(rng, dimensions, num_blocks)
                for _ in range(required_codes - codes)
            ]

    @property
    def usually_passed(self) -> int:
        """Approximate number of filters that a vector passes."""
        return len(self.codes) * _FILTERS_PER_CODE

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices into the unit ``vectors`` and ids of the filters they pass.

        A vector outside all of a code's caps is assigned that code's nearest filter.
        """
        matches = [
            self._list_decode(code_index, vectors)
            for code_index in range(len(self.codes))
        ]
        return tuple(np.concatenate(column) for column in zip(*matches))

    def _chance_to_find(
        self, rng: np.random.Generator, dimensions: int, angle: float
    ) -> float:
        """Estimate one code's recall from random pairs at ``angle``. The random rotation makes all pairs equivalent."""
        anchors, orthogonals = np.linalg.qr(
            rng.standard_normal((_CALIBRATION_PAIRS, dimensions, 2))
        )[0].transpose(2, 0, 1)
        neighbors = math.cos(angle) * anchors + math.sin(angle) * orthogonals
        collisions = set(zip(*self._list_decode(0, anchors))) & set(
            zip(*self._list_decode(0, neighbors))
        )
        return max(len({row for row, _ in collisions}), 1) / _CALIBRATION_PAIRS

    def _draw_code(
        self, rng: np.random.Generator, dimensions: int, num_blocks: int
    ) -> list[np.ndarray]:
        """Sample a matrix per block, with codewords as columns. Summing one codeword per block gives a unit vector."""
        rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        code = []
        for basis in np.array_split(rotation, num_blocks, axis=1):
            codewords = basis @ rng.standard_normal((basis.shape[1], self._words))
            code.append(
                np.float32(
                    codewords
                    / (np.linalg.norm(codewords, axis=0) * math.sqrt(num_blocks))
                )
            )
        return code

    def _list_decode(
        self, code_index: int, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate passing filters block by block, pruning prefixes that can no longer reach the cap height."""
        vectors = vectors.astype(np.float32)
        scores = [vectors @ codewords for codewords in self.codes[code_index]]
        rows, filter_ids = np.arange(len(vectors)), np.full(len(vectors), code_index)
        best_scores = [score[rows, score.argmax(axis=1)] for score in scores]
        slack = np.maximum(sum(best_scores) - self.height, 0)
        for score, best in zip(scores, best_scores):
            is_feasible = score[rows] >= (best[rows] - slack)[:, None]
            prefixes, codeword_ids = np.divmod(np.flatnonzero(is_feasible), self._words)
            rows = rows[prefixes]
            filter_ids = filter_ids[prefixes] * self._words + codeword_ids
            slack = slack[prefixes] - (best[rows] - score[rows, codeword_ids])
        return rows, filter_ids
