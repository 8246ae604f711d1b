"""Ranked search of texts by their words, for a batch of queries over all documents.

A document's impact for a term says how much the term counts there. All impacts of a
document are folded into a short sketch: a term's hash chooses the place, and
the largest impact stays. Looking up a query's terms in the sketch can only give
too much, never too little, so documents are scored exactly in the order of these
bounds, and only until the bounds fall below the worst score still wanted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents
from .words import small_batches, word_hashes

TOP = 20
#: Places of a sketch; documents hold some hundred different terms of a batch of queries.
SKETCH = 1024
#: Queries answered in one pass over the documents, and documents sketched together.
QUERIES = 2000
_DOCS = 1024
_CHUNK = 64
_SALTS = 64

_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[[b for b in range(128) if not chr(b).isalnum()]] = 32


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each term of each text, and where each text's terms start and end.

    Terms are runs of letters, digits and anything beyond ASCII; A-Z count as a-z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if data is not None:
        spaced = pa.py_buffer(_SPACED[np.frombuffer(data, dtype=np.uint8)])
        texts = pa.LargeStringArray.from_buffers(len(texts), offsets, spaced, None, 0, texts.offset)
    return word_hashes(texts)


@dataclass
class Queries:
    """A batch of queries: their distinct terms, and how often each query has each of them."""

    ids: list
    terms: np.ndarray
    query_terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Queries:
        hashes, bounds = term_hashes(pa.array(texts, pa.string()))
        terms = np.unique(hashes)
        counted = [
            np.unique(np.searchsorted(terms, hashes[a:b]), return_counts=True)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True)
        ]
        return cls(ids, terms, [c[0] for c in counted], [c[1] for c in counted])

    def lookups(self) -> np.ndarray:
        """How many terms of each query (column) fall on each place of a sketch (row)."""
        out = np.zeros((SKETCH, len(self.ids)))
        places = self.places()
        for q, (terms, repeats) in enumerate(zip(self.query_terms, self.repeats, strict=True)):
            np.add.at(out[:, q], places[terms], repeats)
        return out

    def places(self) -> np.ndarray:
        return (self.terms % np.uint64(SKETCH)).astype(np.int64)


def _postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then text, term and count of each of the given terms in each text, sorted."""
    hashes, bounds = term_hashes(texts)
    sizes = np.diff(bounds)
    at = np.searchsorted(terms, hashes)
    known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == hashes)
    text = np.repeat(np.arange(len(sizes)), sizes)[known]
    pairs, counts = np.unique(text * len(terms) + at[known], return_counts=True)
    return sizes, pairs // len(terms), pairs % len(terms), counts


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and the number of documents with each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in small_batches(batches):
            sizes, _, term, _ = _postings(batch["text"], terms)
            totals[:-2] += np.bincount(term, minlength=len(terms))
            totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    totals = np.zeros(len(terms) + 2, dtype=np.int64)
    for term, n in counts:
        totals[term] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _scores(pairs: np.ndarray, impacts: np.ndarray, rows: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """The exact score of documents, given the wanted (document, term) pairs of each as a row."""
    if not len(pairs):
        return np.zeros(len(rows), dtype=np.int64)
    at = np.minimum(np.searchsorted(pairs, rows), len(pairs) - 1)
    return np.where(pairs[at] == rows, impacts[at], 0) @ repeats


def _first(rows: np.ndarray, top: int) -> np.ndarray:
    """The first rows by (-score, id missing, id)."""
    return rows[np.lexsort(rows.T[::-1])[:top]]


def _best(queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """A function that finds each query's best documents among those of one task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, lookups, width = queries.places(), queries.lookups(), len(queries.terms)
        best = [np.zeros((0, 3), dtype=np.int64) for _ in queries.ids]
        # the score that a document must reach to be wanted, for each query
        least = np.ones(len(queries.ids), dtype=np.int64)
        for large in small_batches(batches):
            for start in range(0, len(large), _DOCS):
                batch = large.slice(start, _DOCS)
                sizes, doc, term, count = _postings(batch["text"], queries.terms)
                norm = 100 - 25 + (25 * sizes * n_docs) // n_terms
                impacts = weights[term] * ((1_000_000_000 * count) // (1000 * count + 12 * norm[doc]))
                sketches = np.zeros((len(batch), SKETCH))
                np.maximum.at(sketches, (doc, places[term]), impacts)
                bounds, pairs = sketches @ lookups, doc * width + term
                missing = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
                ids = batch["doc_id"].fill_null(0).to_numpy()
                for q in np.flatnonzero(bounds.max(axis=0) >= least):
                    wanted = np.flatnonzero(bounds[:, q] >= least[q])
                    wanted = wanted[np.argsort(-bounds[wanted, q], kind="stable")]
                    for k in range(0, len(wanted), _CHUNK):
                        if bounds[wanted[k], q] < least[q]:
                            break
                        chosen = wanted[k : k + _CHUNK]
                        rows = chosen[:, None] * width + queries.query_terms[q]
                        scores = _scores(pairs, impacts, rows, queries.repeats[q])
                        found = np.column_stack((-scores, missing[chosen], ids[chosen]))[scores >= least[q]]
                        best[q] = _first(np.concatenate((best[q], found)), top)
                        if len(best[q]) == top:
                            least[q] = -best[q][-1, 0]
        rows = np.concatenate(best)
        query = np.repeat(np.arange(len(best)), [len(b) for b in best])
        doc_ids = pa.array(rows[:, 2], mask=rows[:, 1] == 1)
        yield pa.RecordBatch.from_arrays([pa.array(query), doc_ids, pa.array(-rows[:, 0])], ["query", "doc_id", "score"])

    return search


def _ranked(found: DataFrame, top: int) -> DataFrame:
    """The first documents of each query, chosen in shares first, so that many tasks' findings don't meet in one."""
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    shares = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id", "score"), F.lit(_SALTS))).orderBy(*order)
    chosen = found.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return chosen.withColumn("rank", rank).where(F.col("rank") <= top)


def _search_batch(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    n_docs, n_terms, with_term = _statistics(docs, queries.terms)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * with_term + 1))).astype(np.int64)
    search = _best(queries, weights, n_docs, max(n_terms, 1), top)
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "query long, doc_id long, score long")
    ids = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return _ranked(found, top).join(ids, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The best documents for each query: item_id, rank (from 1), doc_id and score.

    ``docs`` needs doc_id and text, ``queries`` item_id and text; other columns are ignored. A
    document scores for each term of the query that it has: more for rare terms
    and for frequent use, less if it is long. Terms that a query repeats count as
    often. Documents without any of the terms, or with only terms that nearly all
    documents have, score 0 and aren't listed, so a query may get fewer
    than ``top`` or none, as those with a null or empty text do. Equal scores
    are ranked by doc_id, a missing one last. Repeated documents are listed each on its
    own, and queries that share an id are answered each on its own.

    All documents are scored against all queries, QUERIES at a time; each such
    block takes two passes over the texts and no shuffle of them.
    """
    blocks = -(-queries.count() // QUERIES)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for k in range(blocks):
        rows = queries.where(block == k).select(F.col("item_id").cast("long"), "text").collect()
        batch = Queries.of([r.item_id for r in rows], [r.text for r in rows])
        if len(batch.terms):
            found = found.union(_search_batch(docs, batch, top))
    return found


def search_query(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best of all ``documents`` for each item of ``benchmark``."""
    return search(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
