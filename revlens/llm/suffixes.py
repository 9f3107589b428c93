"""Suffix arrays by a difference cover modulo three.

Suffixes at positions that are not a multiple of three are sampled.  Sorting
their triples of symbols gives each a name, and the suffix order of the shorter
string of names, found the same way, is the order of the sampled suffixes.
The other suffixes are sorted by their first symbol and the sampled suffix
after it, and merged in.
"""

from __future__ import annotations

import numpy as np


def _pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """One number per row that orders rows by ``high``, then ``low``."""
    if (int(high.max(initial=0)) + 1) * (int(low.max(initial=0)) + 1) >= 1 << 63:
        low = np.unique(low, return_inverse=True)[1]
    return high * (int(low.max(initial=0)) + 1) + low


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes of an array of positive integers, in lexicographic order.

    With a ``depth``, suffixes with the same first ``depth`` symbols stand
    together, but in any order; names that cover so many are not ordered further.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    padded = np.concatenate([text, np.zeros(4, np.int64)]).astype(np.int64)
    # A position at the end of the text keeps the two parts of the string of names apart.
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = _pair(padded[sampled], _pair(padded[sampled + 1], padded[sampled + 2]))
    order = np.argsort(triples)
    fresh = np.diff(triples[order], prepend=-1) != 0
    if not fresh.all() and (depth is None or depth > 3):
        names = np.empty(len(order), np.int64)
        names[order] = np.cumsum(fresh)
        order = suffix_array(names, depth and -(-depth // 3))
    sampled = sampled[order]
    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)
    sampled = sampled[sampled < n]

    by_next = _pair(padded[:n + 1], rank[1:n + 2])
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_next[rest])]
    by_second = _pair(padded[:n], by_next[1:n + 1])
    # Both sides of a comparison go on as sampled suffixes after one symbol, or after two.
    before = np.searchsorted(by_next[sampled[sampled % 3 == 1]], by_next[rest])
    before += np.searchsorted(by_second[sampled[sampled % 3 == 2]], by_second[rest])
    return np.insert(sampled, before, rest)
