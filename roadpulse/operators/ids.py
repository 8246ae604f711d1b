"""Dense new identifiers above a stored maximum, without a global window.

Rows are numbered within each partition, per-partition counts (one small row
per partition) give each partition its offset, and ``start + offset + n``
becomes the id. The input is checkpointed first so both passes see the same
rows in the same partitions, also after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import checkpoint_root

_PARTITION_SHIFT = 33


def assign_ids(spark: SparkSession, rows: DataFrame, start: int, name: str = "road_id") -> DataFrame:
    """``rows`` with ``name`` = start + 1, start + 2, ... (distinct, dense)."""
    checkpoint_root(spark)
    tagged = rows.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_n", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _PARTITION_SHIFT)
    ).checkpoint()
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, acc = [], 0
    for pid, n in counts:
        offsets.append((pid, acc))
        acc += n
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off bigint")
    # One row per partition: a bounded side, safe to broadcast.
    out = tagged.join(F.broadcast(off), "_pid", "left")
    return out.withColumn(name, F.lit(start) + F.col("_off") + F.col("_n") + F.lit(1)).drop("_pid", "_n", "_off")
