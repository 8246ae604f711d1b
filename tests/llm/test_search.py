"""Ranked search against scores of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from roadpulse.llm import search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.encode().lower().decode() for t in TERMS.findall(text or "")]


def expected(docs, queries, top=20):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        found = []
        for doc, c in counts:
            norm = 75 + 25 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = 0
            for t in terms(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * norm))
            if score > 0:
                found.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, f[3], -f[0]) for rank, f in enumerate(sorted(found)[:top], 1)]
    return Counter(out)


def found(docs, queries, **options):
    return Counter(tuple(r) for r in search.search(docs, queries, **options).collect())


@pytest.fixture(scope="module")
def queries(odd_rows):
    """Made-up queries: passages of the documents, repeats, rare and unknown words, and none at all."""
    texts = [odd_rows[k][1] for k in (0, 3, 40, 45, 50)] + ["one", "ONE, two; words!", "élan Élan σ", "zzz", "", None, "-"]
    return [(k, t) for k, t in enumerate(texts)] + [(3, "a b a a"), (None, "the same five words")]


def test_odd_documents(spark, odd_docs, odd_rows, queries):
    frame = spark.createDataFrame(queries, "item_id long, text string")
    docs = [(r[0], r[1]) for r in odd_rows]
    assert found(odd_docs, frame) == expected(docs, queries)
    assert found(odd_docs, frame, top=3) == expected(docs, queries, 3)


def test_queries_in_blocks(spark, odd_docs, odd_rows, queries, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 5)
    frame = spark.createDataFrame(queries, "item_id long, text string")
    assert found(odd_docs, frame) == expected([(r[0], r[1]) for r in odd_rows], queries)


def test_ties_and_bounds(spark):
    """Many documents of one score, and few terms on few places, where bounds are far too high."""
    rng = random.Random(1)
    few = [f"t{k}" for k in range(3000)]
    docs = [(k, " ".join(rng.choices(few, k=400))) for k in range(300)] + [(1000 - k, "t1 t2 t3") for k in range(300)]
    queries = [(k, " ".join(rng.choices(few, k=60))) for k in range(20)] + [(20, "t1 t2"), (21, " ".join(few))]
    frames = [spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((docs, "doc_id"), (queries, "item_id"))]
    assert found(frames[0].repartition(4), frames[1]) == expected(docs, queries)


def test_empty_tables(spark, empty_docs, odd_docs, queries):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert search.search(odd_docs, nothing).collect() == []
    assert search.search(empty_docs, spark.createDataFrame(queries, "item_id long, text string")).collect() == []


def test_whole_table(spark, small_dir):
    rows = [
        [tuple(r) for r in spark.read.parquet(f"{small_dir}/{t}.parquet").select(key, "text").collect()]
        for t, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    ]
    assert Counter(tuple(r) for r in search.search_query(spark, small_dir).collect()) == expected(*rows)
