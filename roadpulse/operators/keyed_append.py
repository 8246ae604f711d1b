"""Replay-safe appends to Parquet tables keyed by a natural key.

A load appends only rows whose key is not stored yet (a ``left_anti`` join on
the key columns), so running the same load twice adds nothing and stored rows
never change. Within one load the caller picks one row per key first.
One writer per table is assumed; Spark's commit protocol keeps a failed write
invisible, and rerunning the load completes it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.session import checkpoint_root


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Create an empty table at ``path`` unless something is already there."""
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared schema (works for an empty table too)."""
    return spark.read.schema(schema).parquet(path)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order``, as a partial-aggregating ``min``."""
    rest = [c for c in rows.columns if c not in keys and c not in order]
    best = rows.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in (*order, *rest)]).select(*rows.columns)


def append_new(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Append the rows whose key is not stored at ``path``.

    For a partitioned table the stored keys are read only from the partitions
    the load touches (their values are a short list: one per date), so the
    anti-join does not grow with the table's history.
    """
    ensure_table(spark, path, schema, partition_by)
    checkpoint_root(spark)
    load = rows.select(*[f.name for f in schema.fields]).checkpoint()
    stored = read_stored(spark, path, schema)
    if partition_by:
        touched = load.select(*partition_by).distinct().collect()
        if not touched:
            return
        cond = None
        for r in touched:
            one = None
            for c in partition_by:
                eq = F.col(c) == F.lit(r[c])
                one = eq if one is None else one & eq
            cond = one if cond is None else cond | one
        stored = stored.filter(cond)
    stored = stored.select(*[F.col(k).alias(f"stored_{k}") for k in keys])
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in keys])
    fresh = load.join(stored, same_key, "left_anti")
    if partition_by:
        # Contiguous key ranges per task: few files per partition, and a large
        # partition still spreads over several tasks.
        fresh = fresh.repartitionByRange(*partition_by, *keys)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
