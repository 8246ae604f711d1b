"""Packing token sequences: a configuration linear program over the histogram of lengths."""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import documents, ranked, saved
from .words import small_batches

CAPACITY = 4096
END_OF_TEXT = 1
#: Lengths are rounded up to a multiple of this for the program, which bounds its size.
GRAIN = 8
#: Words that a worker keeps the ids of, about 50 MB; the rest of a corpus' words are rare.
_MOST_WORDS = 300_000


#: The letters that byte-level tokenizers write bytes with: printable ones stand for themselves.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTERS = {b: chr(b) for b in _PLAIN} | {
    b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in set(_PLAIN))
}
_ENDED = re.compile(rb"([A-Za-z]+)([!-&(-/:-@\[-`{-~]+)")


class WordIds(dict):
    """The ids of words as little-endian bytes, worked out when a word is first asked for.

    The tokenizer must drop white space, split runs of letters from all else and
    lower-case them, so that a word's ids never depend on its neighbours. A word
    of lower-case letters then goes straight to the tokenizer's model. When the
    table is full, words not in it are worked out each time.
    """

    def __init__(self, model: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True

    def _ids(self, word: bytes) -> bytes:
        lower = word.lower()
        if lower != word:
            return self[lower]
        text = word.decode()
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            ids = [x.id for x in self.tokenizer.model.tokenize("".join(map(_LETTERS.__getitem__, word)))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if ended := _ENDED.fullmatch(word):
            return self[ended[1]] + self[ended[2]]
        found = self._ids(word)
        if len(self) < _MOST_WORDS:
            self[word] = found
        return found

    def text(self, text: str) -> bytes:
        """The ids of a whole text, 4 bytes each."""
        return b"".join(map(self.__getitem__, text.encode().split()))


@cache
def word_ids(model: str) -> WordIds:
    """The table for a tokenizer file's text; one for each Python process."""
    return WordIds(model)


def token_pieces(docs: DataFrame, model: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's ids and an end mark, cut where longer than ``capacity``.

    Returns doc_id, piece (from 0), start, length, ids_crc32 and, if asked for,
    ids (bytes). ``model`` is the text of a tokenizer file. A null or empty text
    is the end mark alone.
    """
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(model)  # kept for a worker's later tasks
        for batch in small_batches(batches):
            found = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = words.text(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    found.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            columns = list(zip(*found, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k, _ in zip(columns, kinds, names)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def fullest(values: np.ndarray, sizes: np.ndarray, capacity: int) -> Counter:
    """The configuration (size -> how many) of the highest value: an unbounded knapsack over sorted ``sizes``."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        n = fitting[room]
        worth = best[room - sizes[:n]] + values[:n]
        k = int(worth.argmax())
        best[room], choice[room] = worth[k], k
    found, room = Counter(), capacity
    while choice[room] >= 0:
        size = int(sizes[choice[room]])
        found[size] += 1
        room -= size
    return found


def configurations(counts: dict[int, int], capacity: int, step: float = 0.5, rate: float = 0.3) -> list[tuple[Counter, int]]:
    """Configurations and how often each is used, such that every piece of the histogram has a place.

    Multiplicative weights: every size has a price, at first its size. The
    configuration that is worth most at these prices is used for a share of what
    is left of its scarcest size, rounded to whole sequences, and the prices of
    its sizes fall by the share of them that it took. So sizes that good
    configurations pass over grow dear and are taken while small ones are left
    to fill up with. What no configuration takes whole is placed best fit, equal
    sequences at a time. The work depends on the number of sizes only.
    """
    left = Counter({s: n for s, n in counts.items() if n})
    price = {s: float(s) for s in left}
    plan: list[tuple[Counter, int]] = []
    for _ in range(3 * len(left)):
        if not left:
            break
        sizes = np.array(sorted(left))
        found = fullest(np.array([price[s] for s in sizes.tolist()]), sizes, capacity)
        found = Counter({s: min(k, left[s]) for s, k in found.items()})
        if capacity - sum(s * k for s, k in found.items()) >= sizes[0]:
            # sizes that ran short left a gap, which others fill, largest first
            room = capacity - sum(s * k for s, k in found.items())
            for s in reversed(sizes.tolist()):
                more = min(room // s, left[s] - found[s])
                if more > 0:
                    found[s] += more
                    room -= more * s
        times = max(1, int(step * min(left[s] // k for s, k in found.items())))
        for s, k in found.items():
            price[s] *= 1 - rate * times * k / counts[s]
            left[s] -= times * k
        left += Counter()
        plan.append((found, times))
    # open: sequences by the room they have left
    open_: dict[int, list[tuple[Counter, int]]] = {}
    for found, times in plan:
        open_.setdefault(capacity - sum(s * k for s, k in found.items()), []).append((found, times))
    for size in sorted(left, reverse=True):
        while left[size] > 0:
            room = min((r for r in open_ if r >= size and open_[r]), default=None)
            if room is None:
                each = min(capacity // size, left[size])
                open_.setdefault(capacity - size * each, []).append((Counter({size: each}), left[size] // each))
                left[size] %= each
                continue
            found, times = open_[room].pop()
            used = min(times, left[size])
            if times > used:
                open_[room].append((found, times - used))
            open_.setdefault(room - size, []).append((found + Counter({size: 1}), used))
            left[size] -= used
    return [x for group in open_.values() for x in group]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to pieces of 1 to ``capacity`` tokens, for as few sequences as it can.

    ``pieces`` needs doc_id, piece and length and should be a stored table,
    since it is read twice; other columns are carried along. Only the histogram
    of lengths reaches the driver: ``capacity`` rows at most. Pieces of one size
    take the places for it in the order of a hash.
    """
    size = F.ceil(F.col("length") / GRAIN).cast("int")
    pieces = pieces.drop("sequence_id", "offset").withColumn("_size", size)
    counts = {r["_size"]: r["n"] for r in pieces.groupBy("_size").agg(F.count(F.lit(1)).alias("n")).collect()}
    ends: dict[int, list[tuple[int, int, int]]] = {}
    first = 0
    for found, times in configurations(counts, capacity // GRAIN):
        for s, k in found.items():
            before = ends[s][-1][0] if s in ends else 0
            ends.setdefault(s, []).append((before + k * times, k, first))
        first += times
    places = {s: np.array(rows, dtype=np.int64).T for s, rows in ends.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = batch["_size"].to_numpy(), batch["_rank"].to_numpy()
            out = np.zeros(len(sizes), dtype=np.int64)
            for s in np.unique(sizes):
                own = np.flatnonzero(sizes == s)
                until, each, sequence = places[int(s)]
                at = np.searchsorted(until, ranks[own], side="right")
                begin = np.concatenate(([0], until))[at]
                out[own] = sequence[at] + (ranks[own] - begin) // each[at]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, "sequence_id"])

    order = F.xxhash64("doc_id", "piece", *[c for c in pieces.columns if c in ("start", "ids_crc32")])
    numbered = ranked(pieces.withColumn("_order", order), "_size", "_order", "_rank")
    placed = numbered.mapInArrow(place, numbered.withColumn("sequence_id", F.lit(0).cast("long")).schema)
    inside = Window.partitionBy("sequence_id").orderBy("_order", "doc_id", "piece")
    offset = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("length")
    return placed.withColumn("offset", offset).drop("_size", "_order", "_rank")


def tokenizer_file(folder: str | None = None) -> str:
    """The text of the tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pack_query(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every piece of the whole ``documents`` table in sequences of 4096 tokens."""
    pieces = saved(token_pieces(documents(spark, tables), tokenizer_file()), "token-pieces")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
