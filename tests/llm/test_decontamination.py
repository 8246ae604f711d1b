"""Benchmark passages in documents against a search of every window."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import decontamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, doc_id string"


def words(text):
    return WORDS.findall((text or "").encode().lower().decode())


def expected(docs, items):
    windows = {}
    for item, text, *_ in items:
        w = words(text)
        size = min(len(w), 10)
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    out = []
    for doc, text, *_ in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        out.append((doc, len(w), len(hit), tuple(sorted(str(x) for x in found if x is not None)), bool(hit)))
    return Counter(out)


def found(docs, items):
    rows = decontamination.contamination(docs, items).collect()
    return Counter((r[0], r[1], r[2], tuple(r[3]), r[4]) for r in rows)


@pytest.fixture(scope="module")
def planted():
    """Made-up texts over few words, so that passages overlap, repeat and end at text borders."""
    rng = random.Random(5)
    few = ["la", "Élan", "x1", "ß", "de", "TO", "q"]
    many = [f"w{k}" for k in range(300)]

    def prose(pool, n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(pool, k=n))

    texts = [prose(many, 10), prose(many, 30), prose(many, 14), prose(few, 40), "q " * 25, "one two", "de", prose(many, 9)]
    items = [(k * 3, t, "x") for k, t in enumerate(texts)]
    items += [(3, prose(many, 12), None), (None, prose(many, 12), None), (90, None, None), (91, "", None), (92, "-- !", None)]
    docs = []
    for k in range(60):
        source = words(rng.choice(items)[1]) or ["none"]
        start = rng.randint(0, len(source) - 1)
        part = " ".join(source[start : start + rng.randint(1, 30)]).upper().replace("É", "é")
        around = rng.choice([few, many])
        docs.append((k, f"{prose(around, rng.randint(0, 30))}. {part}; {prose(around, rng.randint(0, 30))}"))
    long = " ".join([prose(many, 4000), items[1][1], prose(many, 4000), "q " * 3000])
    return docs + [(60, long), (60, docs[0][1]), docs[1], (None, docs[2][1]), (None, None), (61, ""), (62, None)], items


def test_every_shared_passage_is_found(spark, planted):
    docs, items = planted
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert found(frame, spark.createDataFrame(items, ITEMS)) == expected(docs, items)


def test_long_items_only(spark, planted, odd_docs, odd_rows):
    docs, items = planted
    long = [(1, items[1][1], None), (2, odd_rows[1][1], None), (3, odd_rows[43][1], None)]
    both = [*docs, *((r[0], r[1]) for r in odd_rows)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    assert found(frame, spark.createDataFrame(long, ITEMS)) == expected(both, long)


def test_words_are_split_faster_than_by_ranges(spark):
    """The same words as by a pattern of ranges, in less than half the time."""
    every = "".join(f"a{chr(c)}B" for c in range(1, 0x250)) + " long-winded, Élan; "
    texts = spark.range(32).select(F.repeat(F.lit(every), 300).alias("text")).repartition(8).cache()
    ranges = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

    def timed(pattern):
        start = time.perf_counter()
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        total = texts.agg(F.sum(F.xxhash64(found).cast("decimal(38,0)"))).first()[0]
        return time.perf_counter() - start, total

    runs = [(timed(decontamination.WORD), timed(ranges)) for _ in range(4)]
    texts.unpersist()
    assert len({total for run in runs for _, total in run}) == 1
    assert 2 * min(new[0] for new, _ in runs) < min(old[0] for _, old in runs), runs


def test_empty_tables(spark, empty_docs, odd_docs):
    nothing = spark.createDataFrame([], ITEMS)
    assert decontamination.contamination(empty_docs, nothing).collect() == []
    assert not any(r.contaminated for r in decontamination.contamination(odd_docs, nothing).collect())


def test_whole_table(spark, small_dir):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark")]
    docs = tables[0].select("doc_id", "text")
    result = expected([tuple(r) for r in docs.collect()], [tuple(r) for r in tables[1].select("item_id", "text").collect()])
    assert found(*tables) == result
    assert sum(r[4] for r in result) > 0
