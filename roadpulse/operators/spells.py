"""Spells: runs of readings of one key that follow each other within a given gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _joined(pieces: DataFrame, within: Sequence[str], keys: Sequence[str], gap_us: int) -> DataFrame:
    """Joins pieces (started_at, ended_at, readings, lowest) of one group ``within`` that lie at most the gap apart."""
    in_order = Window.partitionBy(*within).orderBy("started_at")
    before = F.lag("ended_at").over(in_order)
    apart = F.unix_micros("started_at") - F.unix_micros(before) > gap_us
    numbered = pieces.withColumn("_new", F.when(apart, 1).otherwise(0)).withColumn("_spell", F.sum("_new").over(in_order))
    return numbered.groupBy(*within, "_spell").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"),
        F.min("lowest").alias("lowest"),
    ).select(*keys, "started_at", "ended_at", "readings", "lowest")


def spells(readings: DataFrame, keys: Sequence[str], at: str, value: str, gap_us: int) -> DataFrame:
    """Each key's spells: started_at, ended_at, readings (distinct times) and the lowest value.

    Days are worked through apart before their spells are joined, so the readings
    of a busy key are spread over many tasks.
    """
    times = readings.groupBy(*keys, F.col(at).alias("started_at")).agg(F.min(value).alias("lowest"))
    times = times.select(
        *keys, F.to_date("started_at").alias("_day"), "started_at", F.col("started_at").alias("ended_at"),
        F.lit(1).cast("bigint").alias("readings"), "lowest",
    )
    return _joined(_joined(times, [*keys, "_day"], keys, gap_us), keys, keys, gap_us)
