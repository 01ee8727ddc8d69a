"""A minimal perfect hash function over 128-bit keys, using about 3.3 bits per key.

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed
into the next, smaller level (BBHash; Limasset et al., 2017). A key's slot is the rank of its bit.
"""

from collections.abc import Sequence

import numpy as np

from blockflow.llm.arrays import mix, sizes_to_offsets

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps `n` distinct keys, given as two `uint64` columns, to unique slots in `[0, n)`."""

    def __init__(self, bits: bytes, level_sizes: Sequence[int]):
        self.bits = bits
        self.level_sizes = list(level_sizes)
        self._words = np.frombuffer(bits, "<u8")
        self._ranks = sizes_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for `keys`, which must be distinct."""
        levels = []
        while len(keys):
            size = 64 * (len(keys) * _BITS_PER_KEY // 64 + 1)
            positions = _hash_positions(keys, len(levels), size)
            has_single_key = np.bincount(positions, minlength=size) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").tobytes())
            keys = keys[~has_single_key[positions]]
        return cls(b"".join(levels), [8 * len(level) for level in levels])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes):
            if not len(pending):
                break
            positions = level_offset + _hash_positions(keys[pending], level, size)
            prefix_bits = self._words[positions >> 6] << (63 - (positions & 63)).view(
                np.uint64
            )
            found = prefix_bits >> 63 == 1
            ranks = self._ranks[positions >> 6] + np.bitwise_count(prefix_bits) - 1
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            level_offset = level_offset + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(mix(keys[:, 0] + level) ^ keys[:, 1]) % size).view(np.int64)
