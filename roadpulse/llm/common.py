"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import saved as saved

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RANGE_BITS = 10


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z and nothing else; the full ``lower`` is the faster way where all is ASCII."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def same(left: Column, right: Column) -> Column:
    """Equal, nulls included."""
    return left.eqNullSafe(right)


def order_ranges(order: Column) -> Column:
    """Which of 1024 ranges of 64-bit hashes a value lies in, in the hashes' order."""
    return F.shiftright(order, 64 - _RANGE_BITS)


def ranked(df: DataFrame, group: str, order: str, rank: str) -> DataFrame:
    """Adds each row's place in its group, from 0 without gaps, by the 64-bit hash column ``order``.

    A group is cut into ranges of the hash, which are numbered apart and put one
    after another by their counts, so that a group of any size is spread over
    many tasks. Rows with equal hashes take neighbouring places in any order.
    """
    part, before = "_range", "_before"
    df = df.withColumn(part, order_ranges(F.col(order)))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, part)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(before))
    )
    place = F.row_number().over(Window.partitionBy(group, part).orderBy(order))
    return (
        df.withColumn(rank, place.cast("long") - 1)
        .join(offsets, [group, part])
        .withColumn(rank, F.col(rank) + F.col(before))
        .drop(part, before)
    )
