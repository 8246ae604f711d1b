"""Language identification by the ranks of a text's most frequent character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents
from .grams import grams, letter_bytes
from .words import small_batches

PROFILE = 300
SAMPLE = 1500
UNDETERMINED = "und"
_SIZES = (1, 2, 3)


def _counted(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all sizes in sorted order, and how often each occurs."""
    parts = []
    for size in _SIZES:
        codes, valid = grams(data, size)
        parts.append(codes[valid])
    codes = np.sort(np.concatenate(parts))
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else np.zeros(0, int)
    return codes[starts], np.diff(np.append(starts, len(codes)))


def _ranked(codes: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` frequent n-grams, most frequent first; ties in the n-grams' order."""
    return codes[np.argsort(-counts, kind="stable")[:most]]


def fit(docs: DataFrame, sample: int = SAMPLE, size: int = PROFILE) -> dict[str, list[int]]:
    """For each language of ``docs`` (doc_id, text, lang) its most frequent n-grams, most frequent first.

    About ``sample`` documents of each language are counted, drawn by a hash of
    their ids; all of a rarer one. Rows without a language or text are left out.
    """
    docs = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    share = docs.groupBy(F.col("lang").alias("_lang")).agg((sample / F.count(F.lit(1))).alias("_share"))
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1))), F.lit(1 << 20)) / (1 << 20)
    # one row a language; a join by shuffle would put all texts of a language into one task
    drawn = docs.join(F.broadcast(share), F.col("lang") == F.col("_lang")).where(draw < F.col("_share")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                codes, counts = _counted(letter_bytes(pa.array(group["text"], pa.large_string()))[0])
                yield pd.DataFrame({"lang": lang, "gram": codes.astype(np.int64), "n": counts.astype(np.int64)})

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        drawn.mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= size)
        .orderBy("lang", "rank")
        .collect()  # size rows a language
    )
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predict(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """doc_id, lang_pred and score of each document.

    The distance to a language sums up how far each of the text's frequent
    n-grams is from its place in the profile, and the profile's length for one
    that it lacks. The score is 1 less the distance's share of the largest
    possible. Texts without a letter, and all if there are no profiles, are
    ``und`` with score 0; of equal distances the first language by name wins.
    """
    names = sorted(profiles)
    size = max(map(len, profiles.values()), default=0)
    known = np.unique(np.concatenate([np.array(profiles[x], dtype=np.uint32) for x in names] or [np.zeros(0, np.uint32)]))
    places = np.full((len(known) + 1, len(names)), -1, dtype=np.int64)
    for k, name in enumerate(names):
        places[np.searchsorted(known, np.array(profiles[name], dtype=np.uint32)), k] = np.arange(len(profiles[name]))

    def guess(data: np.ndarray, text: str | None) -> tuple[str, float]:
        if not names or not text or not any(map(str.isalpha, text[:200])) and not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        own = _ranked(*_counted(data), size)
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        there = places[at]
        away = np.where(there < 0, size, np.abs(there - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return names[best], float(1 - away[best] / (size * max(len(own), 1)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, bounds = letter_bytes(batch["text"])
            found = [
                guess(data[a:b], text.as_py()) for a, b, text in zip(bounds[:-1], bounds[1:], batch["text"], strict=True)
            ]
            languages = pa.array([x[0] for x in found], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], languages, pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the profiles: a quarter of all, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_query(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of each row of the whole ``documents`` table."""
    docs = documents(spark, tables)
    profiles = fit(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
