"""Words of many texts at once, as numpy arrays over one Arrow batch.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``; A-Z count as
a-z. The functions work on the joined bytes of a batch, so their cost follows
the bytes read and not the number of texts or words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 16


def small_batches(batches: Iterable[pa.RecordBatch], most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``text``, which bounds the arrays made from them."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // most, prepend=0))
        for a, b in zip([0, *cuts], [*cuts, len(ends)], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit (new array)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    p = np.full(n, base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_POWERS = _powers(_BASE, _BLOCK)
_INVERSE = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), _BLOCK)


def _at(table: np.ndarray, top: np.uint64, position: np.ndarray) -> np.ndarray:
    """The power for each position, from a table of the low and one of the high part."""
    high = _powers(top, int(position.max(initial=0)) // _BLOCK + 1)
    return table[position % _BLOCK] * high[position // _BLOCK]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased bytes of all texts in one array, and where each text starts and ends in it."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return _LOWER[np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]]], ends - ends[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash for each word in order, and where each text's words start and end.

    A word's hash is a polynomial in its bytes, taken as a difference of running
    sums over the whole batch and moved to a common exponent.
    """
    data, bounds = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    # words also end where a text does
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    starts[filled] = inside[filled + 1]
    last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    ends[last] = inside[last + 1]
    first, final = np.flatnonzero(starts), np.flatnonzero(ends)
    counts = np.searchsorted(first, bounds)
    if not len(first):
        return np.zeros(0, dtype=np.uint64), counts
    n = len(data)
    top = np.uint64(pow(int(_BASE), _BLOCK, 1 << 64))
    top_inverse = np.uint64(pow(int(_BASE), -_BLOCK, 1 << 64))
    terms = np.empty(n + 1, dtype=np.uint64)
    terms[0] = 0
    np.add(data, np.uint64(1), out=terms[1:], dtype=np.uint64, casting="unsafe")
    high = _powers(top, n // _BLOCK + 1)
    for k in range(0, n, _BLOCK):
        part = terms[1 + k : 1 + min(k + _BLOCK, n)]
        part *= _POWERS[: len(part)]
        part *= high[k // _BLOCK]
    np.cumsum(terms, out=terms)
    hashes = terms[final + 1] - terms[first]
    hashes *= _at(_INVERSE, top_inverse, first)
    return mix(hashes), counts


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` words of one text; a shorter text is one run as a whole."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    out = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        out *= _BASE
        out += hashes[k : len(hashes) - width + 1 + k]
    return mix(out + np.uint64(width))
