"""Shared pieces of the streaming jobs.

Sources are file streams of recorded rows (the same shape a broker source
delivers), read with a declared schema. Each job keeps its progress in a
checkpoint folder, so a stop and restart resumes where it left off, and runs
its micro-batches through ``foreachBatch`` with replay-safe writes: a batch
re-run after a failure adds nothing twice.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import local_path
from roadpulse.sources.tables import read_table


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of folder ``path``.

    A table stored as a single file is streamed through its folder, with a
    file-name filter selecting just that file.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = local_path(path)
    if "://" not in path.replace("file://", "") and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def broker_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A streaming DataFrame of a broker topic, in the same record shape as the file streams.

    Needs the Kafka connector on the classpath of the cluster.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
        .select("topic", "partition", "offset", "timestamp", "key", "value")
    )


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the input tables as a stream."""
    return file_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", read_table(spark, tables_dir, name).schema)


def add_summary(path: str, summarise: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that stores a summary of each batch, for summaries that add up on reading.

    Each attempt at a batch is marked, so one that is run again after a failure replaces the first.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        marks = (F.lit(v).cast("bigint").alias(n) for n, v in (("_batch", batch_id), ("_attempt", time.time_ns())))
        summarise(batch).select("*", *marks).write.mode("append").parquet(path)

    return write


def read_summaries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored summaries of all batches, each from its last attempt."""
    rows = spark.read.schema(f"{schema}, _batch bigint, _attempt bigint").parquet(path)
    last = rows.groupBy("_batch").agg(F.max("_attempt").alias("_attempt"))
    return rows.join(last, ["_batch", "_attempt"], "left_semi").drop("_batch", "_attempt")
