"""A hash tree over a table of documents, with a proof for each of them.

Documents are the leaves, in the order of their ids, with one tree for each
source and one more over the sources. Up to three neighbours share a parent.
Whoever knows the root can check one document by its proof alone.

The nodes of a tree are kept as logs in the order in which they get complete:
children stand before their parent, so an aligned block of leaves and all nodes
above them fill one gapless segment. One task writes a segment, and a node's
place in it follows from the sizes of the subtrees before it, so siblings are
read by their place without any links between nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, saved

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
#: Levels of the tree in one segment: 2187 leaves, about 100 KB.
LEVELS = 7
BLOCK = FANOUT**LEVELS
#: Stands for the node itself in a step of a proof.
HERE = "*"
_DIGEST = 32
_PARTITION_SHIFT = 33

_SEGMENT = "tree string, block long, size long, log binary, top binary"


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 (hex) of a row: each field as its length in bytes, ``:`` and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(HERE), node), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's level up and from left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(HERE), F.lit(""))


# ---- places in a segment -----------------------------------------------------------------------


def _height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while FANOUT**height < leaves:
        height += 1
    return height


def node_place(level: int, index: int, leaves: int) -> int:
    """Where node ``index`` of a level stands in the log of a tree with so many leaves."""
    last = (index + 1) * FANOUT**level - 1
    if last < leaves:
        # all leaves up to the node's last one, all nodes they completed before, and its own lower levels
        return level + sum(last // FANOUT**k for k in range(LEVELS + 1))
    # cut off by the end of the tree: closed after all whole subtrees, lowest level first
    whole = sum(leaves // FANOUT**k for k in range(LEVELS + 1))
    return whole + sum(leaves % FANOUT**k != 0 for k in range(1, level))


def write_log(leaves: list[bytes], height: int) -> list[bytes]:
    """All nodes of one tree in the order in which they get complete."""
    log: list[bytes] = []
    open_runs: list[list[bytes]] = [[] for _ in range(height + 1)]

    def add(node: bytes, level: int) -> None:
        log.append(node)
        open_runs[level].append(node)
        if level < height and len(open_runs[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        add(sha256("".join(n.hex() for n in run).encode()).digest(), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(height):
        if open_runs[level]:
            close(level)
    return log


def read_proofs(log: bytes, leaves: int, height: int) -> list[list[str]]:
    """For each leaf the runs on its way up, as hex text with ``HERE`` in its own place."""

    def digest(level: int, index: int) -> str:
        at = _DIGEST * node_place(level, index, leaves)
        return log[at : at + _DIGEST].hex()

    above: list[list[str]] = [[]]
    for level in range(height - 1, -1, -1):
        count = -(-leaves // FANOUT**level)
        lower = []
        for first in range(0, count, FANOUT):
            run = [digest(level, i) for i in range(first, min(first + FANOUT, count))]
            rest = above[first // FANOUT]
            lower += [["".join([*run[:i], HERE, *run[i + 1 :]]), *rest] for i in range(len(run))]
        above = lower
    return above


# ---- trees over tables -------------------------------------------------------------------------


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's place in its tree (from 0, by ``order``) and the tree's size.

    The rows are sorted over all partitions together, so a tree of any size is
    numbered by many tasks; each partition's share of a tree gives the next one
    its offset.
    """
    ordered = saved(
        nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("_at", F.monotonically_increasing_id()),
        "tree-leaves",
    ).withColumn("_part", F.shiftright("_at", _PARTITION_SHIFT))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        ordered.groupBy("tree", "_part")
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select(
            "tree", "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
            F.sum("_n").over(tree).alias("size"),
        )
    )
    place = F.col("_at") - F.col("_first") + F.col("_before")
    return ordered.join(shares, ["tree", "_part"]).withColumn("place", place).drop("_at", "_part", "_first", "_before")


def _block_height(size: int, leaves: int) -> int:
    """A block of a larger tree reaches up to the level where blocks join."""
    return LEVELS if size > BLOCK else _height(leaves)


def _segments(nodes: DataFrame) -> DataFrame:
    """The log of each aligned block of nodes (tree, size, place, digest), and the node on its top."""

    def write(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block["size"][0].as_py()
        log = write_log(block["digest"].to_pylist(), _block_height(size, len(block)))
        return pa.table(
            [block["tree"][:1], block["block"][:1], block["size"][:1], pa.array([b"".join(log)]), pa.array([log[-1]])],
            names=["tree", "block", "size", "log", "top"],
        )

    blocks = nodes.select("tree", "size", "place", "digest", _block().alias("block"))
    return blocks.groupBy("tree", "block").applyInArrow(write, _SEGMENT)


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).cast("long")


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """Segments from the leaves up; the tops of one tier are the leaves of the next."""
    tiers = [saved(_segments(nodes), "tree-log")]
    while not (larger := tiers[-1].where(F.col("size") > BLOCK)).isEmpty():
        tops = larger.select(
            "tree", F.ceil(F.col("size") / BLOCK).cast("long").alias("size"), F.col("block").alias("place"),
            F.col("top").alias("digest"),
        )
        tiers.append(saved(_segments(tops), "tree-log"))
    return tiers


def _tops(tiers: list[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    tops = [tier.where(F.col("size") <= BLOCK).select("tree", "top") for tier in tiers]
    out = tops[0]
    for more in tops[1:]:
        out = out.union(more)
    return out


def _read_segments(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """The proof of each row (tree, place, row): the way up in its segment, then the segment's own way ``above``."""

    def read(block: pa.Table, segment: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size, leaves = segment["size"][0].as_py(), len(block)
        above = segment["above"][0].as_py()
        proofs = read_proofs(segment["log"][0].as_py(), leaves, _block_height(size, leaves))
        steps = pa.array([[*own, *above] for own in proofs], pa.list_(pa.string()))
        tops = pa.array([segment["tree_top"][0].as_py()] * leaves, pa.string())
        return block.select(["tree", "place", "row"]).append_column("tree_top", tops).append_column("proof", steps)

    row = rows.schema["row"].dataType.simpleString()
    schema = f"tree string, place long, row {row}, tree_top string, proof array<string>"
    blocks = rows.select("tree", "place", "row", _block().alias("block")).groupBy("tree", "block")
    return blocks.cogroup(segments.groupBy("tree", "block")).applyInArrow(read, schema)


def _proofs(rows: DataFrame, tiers: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """The proof of each row, from its leaf to the top of its tree and on by the tree's steps ``above``, if any."""
    tops = _tops(tiers)
    tops = tops.withColumn("above", F.array().cast("array<string>")) if above is None else tops.join(above, "tree")
    starts = tops.select("tree", F.lower(F.hex("top")).alias("tree_top"), "above")
    known = None
    for tier in reversed(range(len(tiers))):
        segments = tiers[tier].drop("top")
        reached = segments.where(F.col("size") <= BLOCK).join(starts, "tree")
        if known is not None:
            reached = reached.unionByName(segments.where(F.col("size") > BLOCK).join(known, ["tree", "block"]))
        if tier:
            tops = tiers[tier - 1].where(F.col("size") > BLOCK)
            tops = tops.select("tree", F.col("block").alias("place"), F.struct("block").alias("row"))
            known = _read_segments(tops, reached).select(
                "tree", F.col("place").alias("block"), "tree_top", F.col("proof").alias("above")
            )
            known = saved(known, "segment-proofs")
    return _read_segments(rows, reached)


def prove(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Leaf digest, roots and proof of each document.

    ``docs`` needs the columns FIELDS; ``keep`` names further ones to carry along.
    Returns doc_id, the kept columns, leaf, subroot (the source's), root (of
    all) and proof, one row for each input row. A proof has one text for each level:
    the digests of all nodes under one parent, with ``HERE`` in the place of
    the node on the way, so ``folded(leaf, proof)`` gives the root.

    A null field differs from an empty one. Documents without a source form a
    source of their own, which comes first. Rows without an id come before the
    others, and rows that share an id follow their digests, so that the order of the
    input never matters. An empty table gives no rows. Other columns have no
    part in the tree.
    """
    # a tree's name keeps the order of the sources, null first
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    row = F.struct("doc_id", *keep, leaf_digest(*FIELDS).alias("leaf"))
    leaves = docs.select(tree.alias("tree"), row.alias("row"))
    leaves = _placed(leaves, ["row.doc_id", "row.leaf"]).withColumn("digest", F.unhex("row.leaf"))
    tiers = _grown(leaves)
    sources = _tops(tiers).select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("name")).alias("row"), "top")
    sources = _placed(sources, ["row.name"]).withColumn("digest", F.col("top"))
    upper = _proofs(sources, _grown(sources))
    upper = saved(upper.select("row.name", F.col("tree_top").alias("root"), "proof"), "source-proofs")
    root = upper.select("root").first()
    proofs = _proofs(leaves, tiers, upper.select(F.col("name").alias("tree"), F.col("proof").alias("above")))
    return proofs.select("row.*", F.col("tree_top").alias("subroot"), F.lit(root and root[0]).alias("root"), "proof")


def tampered_documents_query(spark: SparkSession, tables: str) -> DataFrame:
    """Proves all ``documents``, then checks a copy of them in which some texts have lost their line breaks.

    The copy differs where the CRC-32 of the id is even and the text has a line break; exactly these
    documents fail.
    """
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.translate("text", "\n", "")).otherwise(F.col("text"))
    docs = documents(spark, tables)
    received = leaf_digest(*(text if f == "text" else f for f in FIELDS))
    proved = prove(docs.withColumn("received", received), keep=("received",))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
        folded(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
