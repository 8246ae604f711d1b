"""Circulant MinHash over word shingles.

Two permutations of the 32-bit values make every signature coordinate: the first
breaks up any structure of the shingles, the second is shifted by one place for
each further coordinate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from .words import mix, shingle_hashes, word_hashes

_FIRST = np.uint32(0x9E3779B1)
_SECOND = np.uint32(0x85EBCA6B)
_HALF = np.uint32(15)
_CHUNK = 1 << 15


def signatures(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates for each set; ``values`` holds the sets one after another, none empty.

    Coordinate k is the least of ``second(first(v) - k)`` over the set's values.
    """
    out = np.empty((len(starts), size), dtype=np.uint32)
    first = (mix(values) >> np.uint64(32)).astype(np.uint32) * _FIRST
    work, high = np.empty_like(first), np.empty_like(first)
    for k in range(size):
        np.subtract(first, np.uint32(k * int(_FIRST) & 0xFFFFFFFF), out=work)
        np.right_shift(work, _HALF, out=high)
        np.bitwise_xor(work, high, out=work)
        np.multiply(work, _SECOND, out=work)
        out[:, k] = np.minimum.reduceat(work, starts)
    return out


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, bounds = word_hashes(texts)
    return [
        distinct(shingle_hashes(hashes[a:b], width))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True)
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Signatures of many sets, worked through in pieces that stay in the processor's cache."""
    out = np.zeros((len(sets), size), dtype=np.uint32)
    rows: list[int] = []
    total = 0
    for i, s in enumerate(sets):
        if len(s):
            rows.append(i)
            total += len(s)
        if rows and (total >= _CHUNK or i == len(sets) - 1):
            lengths = np.array([len(sets[r]) for r in rows])
            starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            out[rows] = signatures(np.concatenate([sets[r] for r in rows]), starts, size)
            rows, total = [], 0
    return out
