"""Exact duplicates: one document of each distinct text stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, lower_ascii, same, saved


def exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """For each document the one that stays of all with an equal text.

    Texts are equal when their bytes are, after lower-casing A-Z; a null text
    counts as empty. ``docs`` needs ``doc_id`` and ``text``, other columns are
    ignored. Returns doc_id, keep_id, group_size, kept and text_sha256, one row
    for each input row. ``keep`` is ``largest`` or ``smallest`` doc_id. Rows
    that share the id that stays are all kept; a group without any id keeps all.

    Texts are grouped by a 128-bit hash and, within it, by their bytes, which
    takes apart texts that merely share a hash. Equal texts meet before the
    shuffle, so a text with very many copies is sent once from each task.
    """
    pick = {"largest": F.max, "smallest": F.min}[keep]
    text = lower_ascii(F.coalesce("text", F.lit("")))
    hashed = saved(
        docs.select("doc_id", text.alias("text")).select(
            "doc_id", F.unhex(F.md5("text")).alias("hash"), F.unhex(F.sha2("text", 256)).alias("sha")
        ),
        "text-hashes",
    )
    equal = (
        docs.select("doc_id", text.alias("text"))
        .groupBy(F.unhex(F.md5("text")).alias("hash"), "text")
        .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("hash", F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "group_size")
    )
    return hashed.join(equal, ["hash", "sha"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | same(F.col("doc_id"), F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def exact_duplicates_query(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table; the largest doc_id stays."""
    return exact_duplicates(documents(spark, tables))
