"""A uniform shuffle of all rows into shards whose sizes differ by one row at most."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, ranked

SHARDS = 8
PARTS = 256


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are among the ``good`` ones.

    The probabilities follow from their ratios around the most likely count;
    what lies over 12 standard deviations away is left out. Works for any total,
    where numpy's own sampler ends at a billion.
    """
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    mode = min(max((draws + 1) * (good + 1) // (total + 2), low), high)
    spread = 12 * int((draws * (good / total) * (bad / total) * ((total - draws) / max(total - 1, 1))) ** 0.5) + 12
    low, high = max(low, mode - spread), min(high, mode + spread)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(parts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each part sends to each shard, as a uniform random permutation would have it.

    Row sums are the parts' sizes; column sums differ by one at most.
    """
    rng = np.random.default_rng(seed)
    total = sum(parts)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    out = np.zeros((len(parts), shards), dtype=np.int64)
    for i, size in enumerate(parts):
        left, open_ = size, sum(room)
        for j in range(shards):
            open_ -= room[j]
            out[i, j] = draw_hypergeometric(rng, room[j], open_, left)
            left -= int(out[i, j])
        room = [r - int(sent) for r, sent in zip(room, out[i], strict=True)]
    return out


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, parts: int = PARTS, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps) to every row.

    Every column is carried along, null or not, and decides the order; an input
    column named shard or slot is replaced. Equal rows are spread like any
    others. Rows are dealt to ``parts`` by hash, the numbers of rows that go from
    each part to each shard are drawn, and rows are permuted within their part
    and again within their shard. Only one count for each part reaches the
    driver. The same rows and seed give the same result.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    columns = [F.col(f"`{c}`") for c in rows.columns]
    rows = rows.withColumn("_key", F.xxhash64(F.lit(seed), *columns))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("_key", F.lit("part")), F.lit(parts)).cast("int"))
    sizes = {r["_part"]: r["n"] for r in rows.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)], shards, seed)
    ends = F.array(*[F.array(*[F.lit(int(x)).cast("long") for x in row]) for row in np.cumsum(matrix, axis=1)])
    ends = spark.range(1).select(F.posexplode(ends).alias("_part", "_ends"))
    sent = (
        ranked(rows.withColumn("_order", F.xxhash64("_key", F.lit("first"))), "_part", "_order", "_rank")
        # one row for each part, so its size is fixed
        .join(F.broadcast(ends), "_part")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))))
        .drop("_part", "_ends", "_rank", "_order")
    )
    placed = ranked(sent.withColumn("_order", F.xxhash64("_key", F.lit("second"))), "shard", "_order", "slot")
    return placed.drop("_key", "_order")


def shards_query(spark: SparkSession, tables: str) -> DataFrame:
    """Where each row of the whole ``documents`` table goes, with its size in bytes and its text's CRC-32."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, tables).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
