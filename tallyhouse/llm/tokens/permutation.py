"""A keyed pseudorandom permutation of [0, size) that any task can evaluate without a lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.support.arrays import mix64

FEISTEL_ROUNDS = 8


class FeistelPermutation(NamedTuple):
    """A balanced Feistel network over the next power of four, restricted to `size` by cycle-walking.

    The network is reapplied to an out-of-range result until it is in range (Black and Rogaway, 2002),
    which takes under four passes on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        values = np.array(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        half_mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & half_mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & half_mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
