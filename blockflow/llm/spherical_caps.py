"""Locality-sensitive filters on the unit sphere, from random product codes (Becker et al., 2016).

Each filter is a direction. A vector passes it if their inner product is at least the cap height.
The directions are the Cartesian product of per-block codebooks over the rotated vector. This gives
a very large set of filters whose matches can be enumerated without an exhaustive scan.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np

from blockflow.llm.arrays import GOLDEN_RATIO_64, mix

_MIN_WIDTH = 64
_MIN_CODEWORDS, _MAX_CODEWORDS = 16, 1_536
_PASSED_PER_CODE = 1
_N_TRIAL_PAIRS = 1_500
_ROWS_PER_CHUNK = 256


def code_width(length: int) -> int:
    """Return the power-of-two width that vectors of this length are zero-padded to."""
    return max(_MIN_WIDTH, 1 << (length - 1).bit_length())


@dataclass(frozen=True)
class CapFilters:
    """Spherical cap filters built from several independent product codes.

    The codes share one dense `rotation`, and each applies its own random `signs` before rotating.
    """

    rotation: np.ndarray
    signs: np.ndarray
    codewords: np.ndarray
    height: float

    @classmethod
    def design(
        cls, width: int, n_vectors: int, cosine: float, miss_rate: float, seed: int
    ) -> "CapFilters":
        """Build filters with a false negative rate of about `miss_rate` at similarity `cosine`.

        The number of directions grows with `n_vectors` to keep random collisions per vector rare.
        Because the rotation is random, calibration on random pairs is valid for any data.
        """
        rng = np.random.default_rng([seed, width])
        n_blocks, n_codewords = _code_size(n_vectors)
        shape = (n_blocks, n_codewords, math.ceil(width / n_blocks))
        width = n_blocks * shape[2]

        first, noise = _l2_normalize(rng.normal(size=(2, _N_TRIAL_PAIRS, width)))
        noise = _l2_normalize(
            noise - first * (first * noise).sum(axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * noise
        trial_code = _l2_normalize(rng.normal(size=shape))
        scores = [_block_scores(vectors, trial_code) for vectors in (first, second)]
        height = _estimate_cap_height(scores[0])
        matches = [
            set(zip(*list_decode(block_scores, height), strict=True))
            for block_scores in scores
        ]
        collision_prob = max(len({row for row, _ in matches[0] & matches[1]}), 1) / (
            _N_TRIAL_PAIRS + 1
        )

        n_codes = math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
        rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
        signs = rng.choice([-1, 1], (n_codes, width))
        codewords = _l2_normalize(rng.normal(size=(n_codes, *shape)))
        return cls(
            *(array.astype(np.float32) for array in (rotation, signs, codewords)),
            height,
        )

    def passed_by(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter hash of every matching (unit vector, filter) pair."""
        length = unit_vectors.shape[1]
        unit_vectors = unit_vectors.astype(np.float32)
        rows, filter_hashes = [], []
        for code_id, (signs, codewords) in enumerate(
            zip(self.signs, self.codewords, strict=True)
        ):
            rotated = (unit_vectors * signs[:length]) @ self.rotation[:length]
            for start in range(0, len(unit_vectors), _ROWS_PER_CHUNK):
                scores = _block_scores(
                    rotated[start : start + _ROWS_PER_CHUNK], codewords
                )
                matched_rows, directions = list_decode(scores, self.height)
                rows.append(start + matched_rows)
                filter_hashes.append(
                    mix(directions.view(np.uint64) * GOLDEN_RATIO_64 + code_id)
                )
        return np.concatenate(rows), np.concatenate(filter_hashes)


def list_decode(scores: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate all combinations of one codeword per block with a total score of at least `height`.

    `scores` is indexed by block, row and codeword. A partial combination is pruned if the maximum
    scores of the remaining blocks cannot bring it to `height`, so cost scales with output size.
    """
    max_scores = scores.max(axis=2)
    suffix_bounds = max_scores[::-1].cumsum(axis=0)[::-1] - max_scores
    rows = np.flatnonzero(max_scores.sum(axis=0) >= height)
    directions = np.zeros(len(rows), np.int64)
    sums = np.zeros(len(rows), scores.dtype)
    for block_scores, suffix_bound in zip(scores, suffix_bounds, strict=True):
        candidate_sums = sums[:, None] + block_scores[rows]
        feasible, codewords = np.nonzero(
            candidate_sums + suffix_bound[rows, None] >= height
        )
        rows = rows[feasible]
        sums = candidate_sums[feasible, codewords]
        directions = directions[feasible] * block_scores.shape[1] + codewords
    return rows, directions


def _code_size(n_vectors: int) -> tuple[int, int]:
    """Return the number of blocks and the number of codewords per block.

    Directions that share codewords are correlated, which wastes filters. Use the fewest blocks
    that keep decoding cost acceptable, since more blocks require more directions.
    """
    n_blocks = 2
    while (
        n_codewords := math.ceil((2 * n_blocks**4 * n_vectors) ** (1 / n_blocks))
    ) > _MAX_CODEWORDS:
        n_blocks += 1
    return n_blocks, max(n_codewords, _MIN_CODEWORDS)


def _block_scores(vectors: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    blocks = vectors.reshape(len(vectors), len(codewords), -1).transpose(1, 0, 2)
    return blocks @ codewords.transpose(0, 2, 1)


def _estimate_cap_height(scores: np.ndarray) -> float:
    """Estimate the height at which a vector passes about `_PASSED_PER_CODE` filters per code."""
    n_rows = scores.shape[1]
    top_scores = np.sort(scores, axis=2)[:, :, -5:]
    sums = reduce(
        lambda a, b: (a[:, :, None] + b[:, None, :]).reshape(n_rows, -1), top_scores
    )
    target_matches = _PASSED_PER_CODE * n_rows
    return float(np.partition(sums.ravel(), -target_matches)[-target_matches])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
