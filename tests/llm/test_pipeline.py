"""The corpus pipeline's stages, one after another."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from roadpulse.llm import common


def test_stages(spark, small_dir):
    docs = common.documents(spark, small_dir)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = common.saved(stage(spark, docs, small_dir), "stage")
        assert docs.count() > 0, name
        if name != "packing":
            assert docs.columns == columns
    assert docs.where("offset + length > 4096").count() == 0


def test_odd_documents_keep_their_own_columns(spark, odd_docs, odd_rows, small_dir):
    """Null, empty and repeated rows pass, and columns named like an operator's results stay as they are."""
    docs = odd_docs.withColumns({"n_lines": F.lit("own"), "n_dropped": F.lit("own")})
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = common.saved(stage(spark, docs, small_dir), "stage")
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        docs = kept
    rows = docs.collect()
    assert {r.score for r in rows} == {"x", None} and {(r.n_lines, r.n_dropped) for r in rows} == {("own", "own")}
    ids = {r[0] for r in odd_rows}
    assert {r.doc_id for r in rows} <= ids and len(rows) > 0.8 * len(odd_rows)
    assert all(r.n_chars == len(r.text) for r in rows)
    for name, stage in corpus_pipeline.STAGES[2:]:
        docs = common.saved(stage(spark, docs, small_dir), "stage")
        assert docs.count() > 0, name
