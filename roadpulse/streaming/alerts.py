"""Alerts while traffic on a road is severely congested.

Severe readings of one road that follow each other within 20 minutes are one
alert. The stream keeps each road's recent spells and reports an alert as soon as
it starts, grows, or is joined with another by a late reading. Each report also lists the
readings that are new in it. The final alerts are built from these lists as sets, so neither
repeated reports nor readings that come after their spell was let go of
change them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpulse.operators.spells import spells
from roadpulse.plans.readings import SEVERE, congestion
from roadpulse.session import job_folder, use_utc
from roadpulse.streaming.common import run_until_caught_up, table_stream

GAP_US = 20 * 60 * 1_000_000
#: How far behind a road's newest severe reading others are kept, and how long a quiet road's state.
KEEP_US = 24 * 3600 * 1_000_000

_STATE = "times array<bigint>, speeds array<int>"
_REPORT = (
    "road_id bigint, started bigint, ended bigint, reading_count bigint, lowest_speed int,"
    " times array<bigint>, speeds array<int>"
)
REPORTS = _REPORT.replace("started bigint, ended bigint", "started_at timestamp, ended_at timestamp")


def severe_readings(history: DataFrame) -> DataFrame:
    """road_id, recorded_at and speed of the severe readings; rows without road or speeds are ignored."""
    severe = congestion(F.col("current_speed"), F.col("free_flow_speed")) == SEVERE
    return history.where(F.col("road_id").isNotNull() & severe).select(
        "road_id", "recorded_at", F.col("current_speed").alias("speed")
    )


def _report(key: tuple[int], batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds a road's new readings to its recent ones and reports the spells that have any."""
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(batches)
    new = rows[["at", "speed"]].assign(new=True)
    if state.exists:
        times, speeds = state.get
        new = pd.concat([pd.DataFrame({"at": times, "speed": speeds, "new": False}), new])
    readings = new.groupby("at", as_index=False).agg({"speed": "min", "new": "max"})
    spell = (readings["at"].diff() > GAP_US).cumsum()
    reports = []
    for _, part in readings.groupby(spell):
        fresh = part[part["new"]]
        if len(fresh):
            low = int(part["speed"].min())
            reports.append((key[0], part["at"].min(), part["at"].max(), len(part), low, fresh["at"].tolist(), fresh["speed"].tolist()))
    kept = readings[readings["at"] >= readings["at"].max() - KEEP_US]
    state.update((kept["at"].tolist(), kept["speed"].tolist()))
    state.setTimeoutTimestamp(int(rows["arrived"].max().timestamp() * 1000) + KEEP_US // 1000)
    yield pd.DataFrame(reports, columns=["road_id", "started", "ended", "reading_count", "lowest_speed", "times", "speeds"])


def congestion_alerts(readings: DataFrame, sink: str, checkpoint: str) -> None:
    """Reports alerts on a stream of traffic rows until it is caught up; starts again where it stopped.

    A report has the alert as known so far, with the times and speeds of its new
    readings. Readings far behind a road's newest one are let go of, and so are roads that stay quiet for a
    day; a still later reading then gives a report of its own.
    """
    severe = severe_readings(readings).select(
        "road_id", F.unix_micros("recorded_at").alias("at"), "speed", F.current_timestamp().alias("arrived")
    )
    # timers follow the arrival, so that no reading is too late and one dated ahead ends nothing
    reports = severe.withWatermark("arrived", "0 seconds").groupBy("road_id").applyInPandasWithState(
        _report, _REPORT, _STATE, "update", GroupStateTimeout.EventTimeTimeout
    )
    named = reports.select(
        "road_id", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
        "reading_count", "lowest_speed", "times", "speeds",
    )

    def append(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("append").parquet(sink)

    run_until_caught_up(named.writeStream.outputMode("update").foreachBatch(append), checkpoint)


def final_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """One row for each alert reported so far, open ones included."""
    reports = spark.read.schema(REPORTS).parquet(sink)
    readings = reports.select("road_id", F.inline(F.arrays_zip("times", "speeds"))).select(
        "road_id", F.timestamp_micros("times").alias("recorded_at"), "speeds"
    )
    return spells(readings, ["road_id"], "recorded_at", "speeds", GAP_US).select(
        "road_id", "started_at", "ended_at", F.col("readings").alias("reading_count"), F.col("lowest").alias("lowest_speed")
    )


def stream_congestion_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All alerts after streaming the whole traffic history."""
    use_utc(spark)
    folder = job_folder(spark, "congestion-alerts")
    congestion_alerts(table_stream(spark, tables_dir, "traffic_history"), f"{folder}/reports", f"{folder}/checkpoint")
    return final_alerts(spark, f"{folder}/reports")


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

STREAM_CONGESTION_ALERTS_SQL = """
WITH severe AS (
    SELECT road_id, recorded_at, min(current_speed) AS speed FROM traffic_history
    WHERE road_id IS NOT NULL AND 10 * current_speed < 3 * free_flow_speed GROUP BY ALL
), starts AS (
    SELECT *, coalesce(recorded_at - lag(recorded_at) OVER w > INTERVAL 20 MINUTE, true) AS is_start
    FROM severe WINDOW w AS (PARTITION BY road_id ORDER BY recorded_at)
), numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY road_id ORDER BY recorded_at) AS alert FROM starts
)
SELECT road_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS reading_count,
       min(speed) AS lowest_speed
FROM numbered GROUP BY road_id, alert"""
