"""Toxicity: character n-gram embeddings, averaged over a text, into a softmax of two classes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents
from .grams import grams, letter_bytes
from .words import small_batches

SAMPLE = 3000
LONGEST = 50_000
REJECT = 0.7
_BITS = 17
_SIZES = (3, 4)
_DIMENSIONS = 8


class Model(NamedTuple):
    """What scoring needs: each n-gram bucket's part in the difference of the two classes, and their bias."""

    weights: np.ndarray
    bias: float


def _buckets(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and their shares of all n-grams, for each text."""
    data, bounds = letter_bytes(texts)
    found = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        parts = []
        for size in _SIZES:
            codes, valid = grams(data[a:b], size)
            parts.append(_buckets(codes[valid]))
        ids, counts = np.unique(np.concatenate(parts), return_counts=True)
        found.append((ids, (counts / max(counts.sum(), 1)).astype(np.float32)))
    return found


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 12_000, rate: float = 0.4, seed: int = 0) -> Model:
    """Learns embeddings and softmax together, one text at a time, from either class in turn.

    Steps shrink for each weight by the sum of its past gradients, so rare
    n-grams learn as fast as common ones. With texts of one class only, every
    score is 0.
    """
    rng = np.random.default_rng(seed)
    classes = [np.flatnonzero(toxic == value) for value in (0, 1)]
    if not all(map(len, classes)):
        return Model(np.zeros(1 << _BITS, dtype=np.float32), -np.inf)
    rows = _features(texts)
    embeddings = rng.normal(0, 0.1, (1 << _BITS, _DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (_DIMENSIONS, 2)), np.zeros(2)
    past = [np.full(x.shape, 1e-4, dtype=x.dtype) for x in (embeddings, softmax, bias)]
    for step in range(steps):
        i = rng.choice(classes[step % 2])
        ids, shares = rows[i]
        hidden = shares @ embeddings[ids]
        logits = hidden @ softmax + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[step % 2] -= 1
        back = np.outer(shares, softmax @ error).astype(np.float32)
        past[0][ids] += back * back
        embeddings[ids] -= rate * back / np.sqrt(past[0][ids])
        for weights, gradient, sums in ((softmax, np.outer(hidden, error), past[1]), (bias, error, past[2])):
            sums += gradient * gradient
            weights -= 0.05 * gradient / np.sqrt(sums)
    return Model((embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Trains on at most ``sample`` labelled documents of each class, drawn by a hash of their ids.

    Texts over LONGEST characters are left out of training, so the sample's size
    is bounded; scoring takes texts of any length.
    """
    order = F.xxhash64("doc_id")
    drawn = [
        labels.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(order, "doc_id").limit(sample)
        for value in (0, 1)
    ]
    # at most 2 * sample rows
    chosen = F.broadcast(drawn[0].union(drawn[1]).dropDuplicates(["doc_id"]))
    rows = (
        docs.select("doc_id", "text").where(F.length("text") <= LONGEST).join(chosen, "doc_id").toArrow()
    ).sort_by("doc_id")
    texts = rows["text"].combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    return train(texts, rows["toxic"].to_numpy())


def score(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns and ``score``, 0 to 1, of each document; a text without letters, or null, scores 0."""
    weights, bias = model
    keep = tuple(c for c in keep if c != "score")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, bounds = letter_bytes(batch["text"])
            sums, counts = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
            for size in _SIZES:
                codes, valid = grams(data, size)
                parts = np.where(valid, weights[_buckets(codes)], 0).astype(np.float64)
                # a text's own n-grams end before the next text begins
                for values, total in ((parts, sums), (valid, counts)):
                    running = np.concatenate(([0], np.cumsum(values)))
                    total += np.diff(running[np.minimum(bounds, len(values))])
            logits = np.clip(sums / np.maximum(counts, 1) + bias, -700, 700)
            scores = np.where(counts > 0, 1 / (1 + np.exp(-logits)), 0)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], pa.array(scores)], [*keep, "score"])

    docs = docs.select(*dict.fromkeys((*keep, "text")))
    return docs.mapInArrow(rows, docs.select(*keep, F.lit(0.0).alias("score")).schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_query(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table; 1 is predicted from a score of 0.7."""
    docs = documents(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted")
    )
