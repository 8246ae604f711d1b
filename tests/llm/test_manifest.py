"""The hash tree over documents against a plain recursive one."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import manifest


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    fields = (None if v is None else str(v) for v in row)
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def tree(nodes):
    """The top of a list of digests, and for each the siblings on its way up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
    top, above = tree([digest(*run) for run in runs])
    return top, [
        [*run[:i], *run[i + 1 :], *above[r]] for r, run in enumerate(runs) for i in range(len(run))
    ]


def expected(rows):
    """rows: (doc_id, source, lang, n_chars, text)."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] is not None, row[0] or 0, leaf(row), row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([x[2] for x in sorted(sources[name], key=lambda x: x[:3])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    out = []
    for name, rest in zip(names, above, strict=True):
        subroot, proofs = trees[name]
        for (*_, node, row), proof in zip(sorted(sources[name], key=lambda x: x[:3]), proofs, strict=True):
            out.append((row[0], node, subroot, root, digest(*proof, *rest)))
    return out


def proved(docs):
    found = manifest.prove(docs).withColumn("siblings", F.sha2(manifest.siblings(F.col("proof")), 256))
    found = found.withColumn("top", manifest.folded(F.col("leaf"), F.col("proof")))
    rows = found.select("doc_id", "leaf", "subroot", "root", "siblings", "top").collect()
    assert all(r.top == r.root for r in rows)
    return Counter(tuple(r)[:5] for r in rows)


def test_odd_documents(odd_docs, odd_rows):
    rows = [(doc, source, lang, n, text) for doc, text, lang, source, n, *_ in odd_rows]
    assert proved(odd_docs) == Counter(expected(rows))


def test_trees_of_several_segments(spark):
    sizes = {"many": 2 * manifest.BLOCK + 1, "full": manifest.BLOCK, "one": 1}
    rows = [(k * 7 % 10_007, s, None, k, "text") for s, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    assert proved(docs.repartition(6)) == Counter(expected(rows))


def test_no_documents(empty_docs):
    assert manifest.prove(empty_docs).collect() == []


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 27, 28, 2186, 2187])
def test_places_follow_from_subtree_sizes(leaves):
    nodes = [bytes([k % 251, k // 251]) * 16 for k in range(leaves)]
    height = manifest._height(leaves)
    log, level = manifest.write_log(nodes, height), nodes
    for k in range(height + 1):
        assert [log[manifest.node_place(k, i, leaves)] for i in range(len(level))] == level
        level = [bytes.fromhex(digest(*(n.hex() for n in level[i : i + 3]))) for i in range(0, len(level), 3)]


def test_changed_texts_fail(spark, small_dir):
    checked = manifest.tampered_documents_query(spark, small_dir)
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    broken = {d for d, t in texts if zlib.crc32(str(d).encode()) % 2 == 0 and "\n" in (t or "")}
    assert {r.doc_id for r in checked.collect() if not r.verified} == broken
    assert 0 < len(broken) < len(texts)
