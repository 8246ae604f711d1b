"""Near duplicates: documents whose word shingles agree by a given share are linked into groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, same, saved
from .minhash import shingle_sets, sketch
from .words import mix, small_batches

WIDTH = 5
PERCENT = 75
#: A pair at the threshold meets in no band with a chance of (1 - 0.75**5)**48, about 2 in a million.
BANDS, ROWS = 48, 5
#: Members of a bucket on either side of a comparison, and shingles looked at together there.
_BLOCK = 512
_COLUMNS = 4096
_SKETCH = "doc_id long, n_shingles long, low long, high long, bands array<long>"


def _sketches(docs: DataFrame) -> DataFrame:
    """For each document the size of its shingle set, a 128-bit digest of the set and its bands."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = shingle_sets(batch["text"], WIDTH)
            coordinates = sketch(sets, BANDS * ROWS)
            grouped = np.zeros((len(sets), BANDS), dtype=np.uint64)
            for k in range(ROWS):
                grouped = mix(grouped + coordinates[:, k::ROWS])
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            low = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
            high = np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
            starts = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes),
                    pa.array(low.view(np.int64)),
                    pa.array(high.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(starts), pa.array(grouped.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "low", "high", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, _SKETCH)


def _sets(docs: DataFrame) -> DataFrame:
    """The shingle set of each document, as the bytes of its sorted hashes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [s.tobytes() for s in shingle_sets(batch["text"], WIDTH)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "id long, shingles binary")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets agree by PERCENT or more."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (left, right))
                both = np.sort(np.concatenate((x, y)))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                good.append(100 * common >= PERCENT * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(rows, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """id and component (the least id reachable) of each end of the links (a, b).

    In each round every id takes the least component among its neighbours, and
    then its component's component, so long chains close in few rounds.
    """
    ends = saved(links.union(links.select("b", "a")).distinct(), "link-ends")
    labels = ends.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("id"), F.least("a", "low").alias("component")
    )
    labels, moved = saved(labels, "components"), 1
    while moved:
        near = (
            ends.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        )
        nearer = labels.join(near.withColumnRenamed("a", "id"), "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("new")
        )
        jump = labels.select(F.col("id").alias("new"), F.col("component").alias("further"))
        labels = saved(
            nearer.join(jump, "new").select(
                "id", F.least("new", "further").alias("component"), (F.col("old") > F.least("new", "further")).alias("moved")
            ),
            "components",
        )
        moved = labels.where("moved").limit(1).count()
        labels = labels.drop("moved")
    return labels


def _common(sets: list[np.ndarray], asking: int) -> np.ndarray:
    """How many values each of the first ``asking`` sets shares with each of the others."""
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # a value of a single set is common to none
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[places]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((asking, len(sets) - asking), dtype=np.int64)
    for start in range(0, int(np.count_nonzero(counts > 1)), _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        holds = np.zeros((len(sets), min(_COLUMNS, int(column[b - 1]) - start + 1)), dtype=np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        shared += (holds[:asking] @ holds[asking:].T).astype(np.int64)
    return shared


def _joining(group: pd.DataFrame) -> pd.DataFrame:
    """Links between asking and other members of different components, without those that join nothing more."""
    group = group.sort_values("asks", ascending=False, kind="stable")
    asking = int(group["asks"].sum())
    ids, parts = (group[c].to_numpy() for c in ("id", "component"))
    if asking in (0, len(group)):
        return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
    sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    common = _common(sets, asking)
    linked = 100 * common >= PERCENT * (sizes[:asking, None] + sizes[None, asking:] - common)
    top = {int(part): int(part) for part in parts}

    def find(part: int) -> int:
        while top[part] != part:
            top[part] = part = top[top[part]]
        return part

    found = []
    for i, k in np.argwhere(linked & (parts[:asking, None] != parts[None, asking:])):
        x, y = find(int(parts[i])), find(int(parts[asking + k]))
        if x != y:
            top[x] = y
            found.append((ids[i], ids[asking + k]))
    return pd.DataFrame(np.array(found, dtype=np.int64).reshape(-1, 2), columns=["a", "b"])


def _open_links(members: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links inside buckets that still hold several components.

    Members outside a bucket's largest component are compared with the whole
    bucket on full sets, one block of either at a time. Only links leave a block, never its pairs.
    """
    known = labels.select("id", F.col("component").alias("_own"))
    rows = members.where("n > 3").join(known, "id", "left").select(
        "band", "key", "id", "n", F.coalesce("_own", "id").alias("component")
    )
    counts = rows.groupBy("band", "key", "component").agg(F.count(F.lit(1)).alias("m"))
    largest = (
        counts.groupBy("band", "key")
        .agg(F.max(F.struct("m", "component")).alias("top"), F.count(F.lit(1)).alias("parts"), F.sum("m").alias("all"))
        .where("parts > 1")
        .withColumn("asking", F.col("all") - F.col("top.m"))
    )
    rows = rows.join(largest, ["band", "key"]).join(sets, "id")

    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / _BLOCK)

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), blocks(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks(count) - 1))

    columns = ["band", "key", "id", "component", "shingles"]
    asking = rows.where(F.col("component") != F.col("top.component")).select(
        *columns, F.lit(True).alias("asks"), own("asking").alias("block"), every("n").alias("other")
    )
    answering = rows.select(*columns, F.lit(False).alias("asks"), every("asking").alias("block"), own("n").alias("other"))
    groups = asking.union(answering).groupBy("band", "key", "block", "other")
    return groups.applyInPandas(_joining, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near duplicates among ``docs`` (doc_id, text; other columns are ignored).

    Two documents are linked if their sets of 5-word shingles (A-Z lower-cased)
    have at least 75 % of their union in common. Returns one row for each input
    row: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (whether that is the document itself). A text of fewer words
    is one shingle; a text without words, or null, is linked with nothing. Rows
    without an id are linked with nothing and kept.

    Documents with equal sets are one class from the start, with one member
    going on. Classes that share a band are compared with two random members of
    the bucket, so the pairs grow with the members and not with their square.
    Where that leaves a bucket in several components, members outside the
    largest one are compared with all others on full sets, so that many partners
    just below the threshold can't hide one above it.
    """
    sketches = saved(_sketches(docs), "sketches")
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = saved(
        full.groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("first")), "shingle-classes"
    )
    firsts = classes.select(F.col("first").alias("doc_id"))
    banded = full.join(firsts, "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), "n_shingles", F.posexplode("bands").alias("band", "key")
    )
    # one order for all bands: members that share many buckets then meet the same few leaders
    banded = banded.withColumn("draw", F.xxhash64("id"))
    shared = (
        banded.groupBy("band", "key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("draw").alias("least"), F.max("draw").alias("most"))
        .where("n > 1")
    )
    members = saved(banded.join(shared, ["band", "key"]), "bucket-members")
    leaders = members.where("draw = least or draw = most").select(
        "band", "key", F.col("id").alias("leader"), F.col("n_shingles").alias("size")
    )
    close = 100 * F.least("n_shingles", "size") >= PERCENT * F.greatest("n_shingles", "size")
    pairs = (
        members.join(leaders, ["band", "key"])
        .where((F.col("id") != F.col("leader")) & close)
        .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
        .distinct()
    )
    wanted = members.select("id").distinct()
    sets = saved(
        _sets(docs.join(wanted, docs["doc_id"] == wanted["id"], "left_semi")), "shingle-sets"
    )
    labels = components(saved(_linked(pairs, sets), "links"))
    more = saved(_open_links(members, labels, sets), "more-links")
    if not more.isEmpty():
        labels = components(labels.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    in_class = classes.join(labels, classes["first"] == labels["id"], "left").select(
        "low", "high", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )
    found = sketches.join(in_class, ["low", "high", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).select(
        "*", same(F.col("doc_id"), F.col("component_id")).alias("kept")
    )


def near_duplicates_query(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(documents(spark, tables))
