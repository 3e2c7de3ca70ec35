"""Hashes of any span of a byte buffer, from one running sum.

With H(i) the sum of T[byte] * B^j over the first i bytes, modulo 2^64, the span
from s to e hashes to (H(e) - H(s)) / B^s. B is odd, so it has an inverse.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """B^0 ... B^(size - 1) and their inverses."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def rounded(size: int) -> int:
    """A size that nearly all buffers share, or the next power of two, so that few tables of powers are kept."""
    return 1 << max(20, int(size).bit_length())


class SpanHashes:
    """The hashes of spans of one buffer."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(rounded(len(data)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def of_length(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` bytes."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:count]) * self.down[:count])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread what tells two values apart over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
