"""A read-only hash index of 64-bit keys with vectorized lookups."""

from __future__ import annotations

import numpy as np

# 2^64 divided by the golden ratio, for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """Open-addressing hash table in two flat arrays that serialize to tasks as is. Earlier keys need fewer probes."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._bits = max((2 * len(keys)).bit_length(), 16)
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))[::-1]
        slots = self._home(self._keys[pending])
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = self._next(slots[collided])

    def __len__(self) -> int:
        return len(self._keys) - 1

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position among the indexed keys, or -1 if it is not found."""
        keys = keys.view(np.uint64)
        slots = self._home(keys)
        positions = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero((positions >= 0) & (self._keys[positions] != keys))
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            positions[pending] = candidates = self._slots[slots]
            collided = (candidates >= 0) & (self._keys[candidates] != keys[pending])
            pending = pending[collided]
            slots = slots[collided]
        return positions

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _MULTIPLIER >> np.uint64(64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)
