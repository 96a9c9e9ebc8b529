"""Sets of hashed word shingles of whole texts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
_RANDOM = np.random.default_rng(5)
# One number per byte; A-Z have those of a-z.
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE = _RANDOM.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    both = []
    for base in (_BASE, _INVERSE):
        powers = np.full(count, base)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct 5-word shingles of each text, as sorted 64-bit hashes.

    A-Z are lower-cased and words are runs of anything but ASCII white space.  A text
    of fewer than five words is one shingle; one without words has none.
    """
    raw = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    blank = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank])))
    starts, ends = edges[::2], edges[1::2]
    powers, back = _powers(1 << (len(data) - 1).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * powers[: len(data)])])
    words = _mix((sums[ends] - sums[starts]) * back[starts])
    whole = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        whole += words[k : k + len(whole)] * _PLACE[k]
    whole = _mix(whole)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in raw)])).tolist()
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(whole[a : b - WORDS + 1]))
        else:
            few = words[a:b] * _PLACE[: b - a]
            sets.append(_mix(few.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)) if b > a else few)
    return sets
