"""Polynomial hashes of ranges of bytes or of other values, vectorised over a whole text."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class RangeHashes:
    """64-bit hashes of any ranges of ``data``, bytes or well-mixed 64-bit values; equal ranges give equal hashes wherever they lie."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        self.reserve(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((BYTE_VALUES[data] if data.dtype == np.uint8 else data) * self.up[: len(data)], out=self.sums[1:])

    @classmethod
    def reserve(cls, n: int) -> None:
        """Extend the powers of ``BASE`` and of its inverse modulo 2**64 to ``n``."""
        if len(cls.up) < n:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
                factors = np.full(max(2 * len(cls.up), n), base, dtype=np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors, dtype=np.uint64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def of_length(self, size: int) -> np.ndarray:
        """Hashes of all ranges of ``size`` bytes, in order."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])


def mixed(value: np.ndarray) -> np.ndarray:
    """The values with all bits spread over the whole word, one to one."""
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    return value
