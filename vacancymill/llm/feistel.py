"""A keyed pseudo-random permutation of ``range(size)`` that requires no lookup table or sort."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from vacancymill.llm.batches import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network with cycle-walking (Black and Rogaway, 2002).

    The network's domain is ``size`` rounded up to a power of four. Reapplying it until the value is
    below ``size`` preserves the bijection and takes fewer than four passes on average.
    """

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys())

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only values from 0 to {self.size - 1} are permuted")
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        active = np.arange(len(values))
        while len(active):
            left = values[active] >> half_bits
            right = values[active] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            # Undo the final swap so the same network with reversed keys computes the inverse.
            values[active] = right << half_bits | left
            active = active[values[active] >= self.size]
        return values.astype(np.int64)
