"""Fingerprints of whole texts, of fixed length, whose likeness tells how much two texts share.

Every run of a few characters is hashed once. The top bits of the hash choose
one of the bins, which keeps its lowest hash. A bin that none fell into takes
the hash of a full one, chosen by a random walk that depends on the bin alone.
Of each bin only the low bits are stored. Two unequal bins agree in these by
chance now and then, and the likeness makes up for that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BINS = 256
#: Bits that a bin keeps: one hexadecimal digit.
BITS = 4
#: Bytes of a shingle: with them a 64-bit number holds it whole.
SHINGLE = 8
#: A byte that no text has.
_BEFORE = b"\xff" * (SHINGLE - 1)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_TRIES = 16


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers that is one to one."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


_ALL_BINS = np.arange(BINS, dtype=np.uint64)
_SALTS = _mixed(_ALL_BINS + np.uint64(1))


def _walk(bins: np.ndarray, start: int) -> np.ndarray:
    """The next bins on the random walks of ``bins``, one row each."""
    steps = np.arange(start, start + _TRIES, dtype=np.uint64) * np.uint64(BINS)
    return (_mixed(bins[:, None].astype(np.uint64) + steps) % np.uint64(BINS)).astype(np.intp)


def _fill(lowest: np.ndarray) -> np.ndarray:
    """Let every empty bin take the hash of the first full one on its walk."""
    full, filled = lowest != _EMPTY, lowest.copy()
    empty, start = np.flatnonzero(~full), 1
    while len(empty):
        walk = _walk(empty, start)
        hit = full[walk]
        found = hit.any(axis=1)
        filled[empty[found]] = lowest[walk[found, hit[found].argmax(axis=1)]]
        empty, start = empty[~found], start + _TRIES
    return filled


def text_fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text: one hexadecimal digit for each bin.

    Capitals and the kind and amount of white space make no difference. A null
    text counts as empty, and all texts without a character but white space
    share one fingerprint. Shingles that begin before the text are counted too,
    so short texts have as many as they have bytes.
    """
    line = _BEFORE + (" ".join((text or "").lower().split()).encode(errors="replace") or _BEFORE[:1])
    shingles = np.ndarray(len(line) - SHINGLE + 1, "<u8", line, strides=(1,))
    hashes = _mixed(shingles + np.uint64(0x9E3779B97F4A7C15))
    lowest = np.full(BINS, _EMPTY)
    np.minimum.at(lowest, (hashes >> np.uint64(56)).astype(np.intp), hashes)
    # Bins that share a hash after filling must not share their digits.
    digits = (_mixed(_fill(lowest) ^ _SALTS) & np.uint64(15)).astype(np.uint8)
    return (digits[::2] << 4 | digits[1::2]).tobytes().hex()


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text of a column; see :func:`text_fingerprint`."""
    return pa.array((text_fingerprint(text.as_py()) for text in texts), pa.string())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of common shingles (Jaccard similarity) of two fingerprints, from 0 to 1; null if either is null."""
    known = pc.and_(left.is_valid(), right.is_valid())
    pairs = [np.frombuffer("".join(side.filter(known).to_pylist()).encode(), np.uint8).reshape(-1, BINS)
             for side in (left, right)]
    chance = 0.5 ** BITS
    found = np.maximum(((pairs[0] == pairs[1]).mean(axis=1) - chance) / (1 - chance), 0)
    out = np.full(len(left), np.nan)
    out[known.to_numpy(zero_copy_only=False)] = found
    return pa.array(out, mask=~known.to_numpy(zero_copy_only=False))
