"""A keyed permutation of 0 to n - 1 with no lookup table, so any task can evaluate any subset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from forecourt.llm.mixing import UINT64_MASK, splitmix64

_STEPS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network over the smallest even bit width that fits `size` values.

    An out-of-range result is re-encrypted until it is less than `size` (cycle-walking,
    Black and Rogaway, 2002), which takes fewer than four passes on average.
    """

    size: int
    key: int

    def _walk(self, values: np.ndarray, rounds: Sequence[int]) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        half_mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & half_mask
            for round_index in rounds:
                left, right = (
                    right,
                    left
                    ^ splitmix64(
                        splitmix64(self.key & UINT64_MASK, round_index + 1), right
                    )
                    & half_mask,
                )
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, range(_STEPS))

    def inverse(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, range(_STEPS)[::-1])
