"""Character n-grams of many texts at once, within words and with their boundaries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .words import text_bytes

_SPACE = 32
_LETTER = np.full(256, _SPACE, dtype=np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, A-Z lower-cased and all that can't be a letter a space, and each text's bounds.

    Every text has a space before and after it, so no word reaches into another text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, bounds = text_bytes(pc.binary_join_element_wise(space, texts, space, nothing))
    return _LETTER[data], bounds


def grams(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram of up to 4 bytes that starts at each position, as a number, and whether it lies in one word.

    A space may be its first or last byte only, and not all of it.
    """
    n = max(len(data) - size + 1, 0)
    codes = data[:n].astype(np.uint32)
    letter = data != _SPACE
    valid = letter[:n].copy() if size < 3 else np.ones(n, dtype=bool)
    for k in range(1, size):
        codes <<= np.uint32(8)
        codes |= data[k : n + k]
        if size == 2:
            valid |= letter[k : n + k]
        elif k < size - 1:
            valid &= letter[k : n + k]
    return codes, valid
