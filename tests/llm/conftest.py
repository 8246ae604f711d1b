"""Small documents for the corpus operators, with every odd case they define a result for."""

from __future__ import annotations

import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library too
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, score string, n long"


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: copies, near copies, shared lines, nulls, empty and long texts, repeated rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abdeghilmnorstu", k=rng.randint(2, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    line = "This Line stands in many documents and is long enough, é."
    long, base = prose(30_000), prose(60).split()
    texts = [prose(rng.randint(3, 200)) for _ in range(40)]
    texts += [f"{prose(20)}\n {line if k % 2 else line.upper().replace('É', 'é')}\t\n{prose(12)}" for k in range(8)]
    texts += [texts[0], texts[0].upper(), texts[1], long, long + " end"]
    texts += [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in (1, 30, 58)] + [" ".join(base)]
    texts += [None, None, "", " \n\t", "one", "Two words", "1234 !!", "a\n\na\n a\na", "the same five words here " * 9]
    texts += ["no\x1cbreak at\x85other spaces " + prose(8), "Élan ÉLAN élan Σ ς " + prose(8)]
    rows = [
        (k, t, ["en", "de", None][k % 3], [None, "a", "b", "a", "a"][k % 5], len(t or ""), k, "x", None)
        for k, t in enumerate(texts)
    ]
    return rows + [rows[2], rows[2], (None, texts[0], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)
