"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

#: An odd factor has an inverse modulo 2**64, so prefix sums give the hash of any stretch of text.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
SPACE = 32

_powers = {}


def _power(base: int, length: int) -> np.ndarray:
    """The powers of ``base`` modulo 2**64 from 0 on, at least ``length`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        known = np.full(max(length, 1 << 14), base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known


def shingle_hashes(text: str | None, words: int = 5) -> np.ndarray:
    """The distinct shingles of a whole text, sorted.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    of fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    line = np.frombuffer(b" ".join(found) + b" ", np.uint8)
    sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum((line + np.uint64(1)) * _power(FACTOR, len(line))[:len(line)], out=sums[1:])
    ends = np.flatnonzero(line == SPACE)
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(found))
    first, last = starts[:len(found) - size + 1], ends[size - 1:]
    hashes = (sums[last] - sums[first]) * _power(INVERSE, len(line))[first]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes)
