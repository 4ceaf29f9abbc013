"""A keyed hash that gives identical results for Python integers and NumPy arrays."""

from __future__ import annotations

from typing import TypeVar

import numpy as np

UINT64_MASK = (1 << 64) - 1
# The increment and the two multipliers of SplitMix64.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

Unsigned = TypeVar("Unsigned", int, np.ndarray)


def splitmix64(key: Unsigned | int, value: Unsigned) -> Unsigned:
    """Return the output at position `value` of the SplitMix64 sequence seeded with `key`."""
    state = (key + value * GOLDEN) & UINT64_MASK
    state = ((state ^ state >> 30) * _FIRST) & UINT64_MASK
    state = ((state ^ state >> 27) * _SECOND) & UINT64_MASK
    return state ^ state >> 31
