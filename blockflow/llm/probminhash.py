"""Weighted word shingling, probability Jaccard similarity, and ProbMinHash signatures."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockflow.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
    split_words,
    iter_text_chunks,
    hash_windows,
    hash_words,
)

# The remaining high bits of a sort key hold the text's index within its chunk.
_SHINGLE_BITS = 50


class Bags(NamedTuple):
    """Distinct shingles and their counts for a batch of texts, sorted within each text."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles and weights of one text."""
        span = slice(self.offsets[row], self.offsets[row + 1])
        return self.shingles[span], self.weights[span]

    def between(self, start: int, end: int) -> "Bags":
        """Return the bags for the texts in `[start, end)`."""
        span = slice(self.offsets[start], self.offsets[end])
        offsets = self.offsets[start : end + 1] - span.start
        return Bags(self.shingles[span], self.weights[span], offsets)


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Hash and count lowercased shingles of `width` words. A shorter text is a single shingle."""
    shingles, weights, sizes = [], [], []
    for chunk in iter_text_chunks(texts):
        words = split_words(pc.utf8_lower(chunk))
        n_words = np.diff(words.offsets)
        n_windows = np.maximum(n_words - width, 0) + 1
        starts = sizes_to_offsets(n_windows + width - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = hash_words(words)
        hashes = hash_windows(padded, width)[concat_ranges(starts[:-1], n_windows)]
        row_indices = sizes_to_segment_ids(n_windows).view(np.uint64)
        keys = np.sort(row_indices << _SHINGLE_BITS | hashes >> (64 - _SHINGLE_BITS))
        runs = run_offsets(keys)
        shingles.append(keys[runs[:-1]] & ((1 << _SHINGLE_BITS) - 1))
        weights.append(np.diff(runs))
        sizes.append(np.diff(np.searchsorted(runs, sizes_to_offsets(n_windows))))
    offsets = sizes_to_offsets(np.concatenate(sizes))
    return Bags(np.concatenate(shingles), np.concatenate(weights), offsets)


def compute_signatures(bags: Bags, n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature of length `n_registers` for each bag.

    Two signatures match in a given register with probability equal to the bags' similarity.

    Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned to a
    random register, which keeps the shingle with the earliest arrival (Ertl, 2020). Sampling stops
    for a shingle once it passes the maximum register time, as it can no longer update any register.
    """
    n_bags = len(bags.offsets) - 1
    min_times = np.full(n_bags * n_registers, np.inf)
    signatures = np.zeros(n_bags * n_registers, np.uint64)
    shingles = bags.shingles
    weights = bags.weights
    bag_indices = sizes_to_segment_ids(np.diff(bags.offsets))
    last_arrivals = np.zeros(len(shingles))
    n_draws = 0
    while len(shingles):
        draw_indices = (
            np.arange(n_draws, n_draws + n_draws // 2 + 1, dtype=np.uint64)[:, None] + 1
        )
        random_bits = mix(shingles + draw_indices * GOLDEN_RATIO_64)
        intervals = -np.log(((random_bits >> 32) + 0.5) / 2.0**32) / weights
        arrivals = last_arrivals + (
            intervals.cumsum(axis=0) if len(draw_indices) > 1 else intervals
        )
        register_indices = bag_indices * n_registers + (
            (random_bits & 0xFFFFFFFF) * n_registers >> 32
        ).view(np.int64)
        np.minimum.at(min_times, register_indices.ravel(), arrivals.ravel())
        min_indices = np.flatnonzero(min_times[register_indices] == arrivals)
        signatures[register_indices.ravel()[min_indices]] = shingles[
            min_indices % len(shingles)
        ]
        active = np.flatnonzero(
            arrivals[-1]
            < min_times.reshape(n_bags, n_registers).max(axis=1)[bag_indices]
        )
        shingles = shingles[active]
        weights = weights[active]
        bag_indices = bag_indices[active]
        last_arrivals = arrivals[-1, active]
        n_draws = n_draws + len(draw_indices)
    return signatures.reshape(n_bags, n_registers)


def hash_bands(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding the hash with the band index."""
    hashes = np.tile(np.arange(bands, dtype=np.uint64), (len(signatures), 1))
    for band_row in np.hsplit(signatures, signatures.shape[1] // bands):
        hashes = mix(hashes * GOLDEN_RATIO_64 + band_row)
    return hashes.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the sum over shared shingles `i` of `1 / sum_j max(x_j / x_i, y_j / y_i)`.

    Without repeated shingles this equals the Jaccard similarity. Sorting by `x / y` determines
    which argument of each `max` is larger, so the inner sums become cumulative sums.
    """
    positions = np.searchsorted(right[0], left[0]).clip(max=len(right[0]) - 1)
    is_shared = right[0][positions] == left[0]
    x = left[1][is_shared]
    y = right[1][positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_dominant_sums = left[1].sum() - x.cumsum()
    y_dominant_sums = right[1].sum() - y.sum() + y.cumsum()
    return float((1 / (x_dominant_sums / x + y_dominant_sums / y)).sum())
