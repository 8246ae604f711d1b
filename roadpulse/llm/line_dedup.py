"""Line deduplication against levelled, sorted runs of line hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, same, saved

LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5
BATCHES = 4
FAN_OUT = 2
_BLANK = " \t\n\x0b\x0c\r"


def line_key(line: str, least: int) -> bytes | None:
    """The 128-bit hash of a stripped line with A-Z lower-cased; None for lines under ``least`` code points."""
    line = line.strip(_BLANK)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= least else None


class LineRuns:
    """How many documents hold each line and which is the largest, in runs sorted by line hash.

    A batch adds one run to level 0. When a level has ``fan_out`` runs, they are
    merged into one run of the next level, so a line is rewritten once a level
    and the number of runs grows with the logarithm of the batches. Lines that
    a run already shows to be frequent are left out of later batches; these come
    in falling order of doc_id, so the largest holder is known by then.
    """

    def __init__(self, least_documents: int = LEAST_DOCUMENTS, fan_out: int = FAN_OUT) -> None:
        self.least_documents = least_documents
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, runs)
        return rows.groupBy("key").agg(F.sum("n").alias("n"), F.max("holder").alias("holder"))

    def add(self, lines: DataFrame) -> None:
        """Takes in a batch: rows of key and doc_id, each line once for each document."""
        for run in [run for level in self.levels for run in level]:
            known = run.where(F.col("n") >= self.least_documents).select("key")
            lines = lines.join(known, "key", "left_anti")
        self._push(0, lines.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("holder")))

    def _push(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(saved(run.sortWithinPartitions("key"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fan_out:
            runs, self.levels[level] = self.levels[level], []
            self._push(level + 1, self._merged(runs))

    def frequent(self) -> DataFrame:
        """The lines that enough documents hold, with the document that keeps them."""
        rows = self._merged([run for level in self.levels for run in level])
        return rows.where(F.col("n") >= self.least_documents).select("key", "holder")


def _document_lines(docs: DataFrame, least: int) -> DataFrame:
    """doc_id and key of each distinct long line of each document."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                own = {line_key(x, least) for x in (text.as_py() or "").split("\n")} - {None}
                found.extend(own)
                ids.extend([doc] * len(own))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "key"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "doc_id long, key binary")


def drop_repeated_lines(
    docs: DataFrame,
    least_length: int = LEAST_LENGTH,
    least_documents: int = LEAST_DOCUMENTS,
    batches: int = BATCHES,
) -> DataFrame:
    """Removes lines that many documents hold, except in the largest doc_id that holds them.

    Lines are compared without white space at their ends and with A-Z
    lower-cased. Lines under ``least_length`` code points and lines in fewer
    than ``least_documents`` documents stay. Returns all columns of ``docs``
    with the new ``text`` (a null text becomes empty), n_lines (before) and
    n_dropped, which replace input columns of these names. Documents without an
    id count as one that is smaller than all others.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lines = saved(_document_lines(docs, least_length), "document-lines")
    runs = LineRuns(least_documents)
    cuts = lines.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    batch = reduce(lambda a, b: a + b, [(F.col("doc_id") <= c).cast("int") for c in cuts], F.lit(0))
    for k in range(len(cuts) + 1):
        runs.add(lines.where(F.coalesce(batch, F.lit(len(cuts))) == k))
    frequent = saved(runs.frequent(), "frequent-lines")
    drops = (
        lines.join(frequent, "key")
        .where(~same(F.col("doc_id"), F.col("holder")))
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("_drop"))  # no more than the document's own lines
        .withColumnRenamed("doc_id", "_doc")
    )
    joined = docs.join(drops, same(F.col("doc_id"), F.col("_doc")), "left").drop("_doc")
    schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    text_at = docs.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, drop in zip(batch["text"], batch["_drop"], strict=True):
                own = (text.as_py() or "").split("\n")
                gone = set(drop.as_py() or ())
                kept = [x for x in own if line_key(x, least_length) not in gone] if gone else own
                texts.append("\n".join(kept))
                counts.append(len(own))
                dropped.append(len(own) - len(kept))
            columns = [batch.column(k) for k in range(len(schema) - 2)]
            columns[text_at] = pa.array(texts, pa.string())
            columns += [pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return joined.mapInArrow(rewrite, schema)


def line_dedup_query(spark: SparkSession, tables: str) -> DataFrame:
    """Lines before and dropped, and the remaining text's SHA-256, for each row of ``documents``."""
    kept = drop_repeated_lines(documents(spark, tables).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
