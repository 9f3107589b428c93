"""Vectorised hashes of byte and word sequences that agree on every machine."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _power(which: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps)
    return _powers[which][:n]


class Sequence:
    """Hashes of any span of a sequence of 64-bit symbols, in constant time each."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * _power("up", _ODD, n), out=self.sums[1:])

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        down = _power("down", _INVERSE, len(self.sums))
        return mix((self.sums[stop] - self.sums[start]) * down[start])

    def windows(self, k: int, mixed: bool = True) -> np.ndarray:
        """Hash of the k symbols from each position that has so many; if not mixed, its high bits are the best."""
        n = len(self.sums) - k
        if n <= 0:
            return np.zeros(0, np.uint64)
        found = (self.sums[k:] - self.sums[:n]) * _power("down", _INVERSE, n)
        return mix(found) if mixed else found
