"""Congestion alerts over made-up traffic rows, in any order of arrival and with stops between."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from roadpulse.operators.spells import spells
from roadpulse.streaming import alerts

START = datetime(2026, 3, 4, 22, tzinfo=UTC)
SCHEMA = "road_id long, recorded_at timestamp, current_speed int, free_flow_speed int"
GAP = timedelta(minutes=20)


@pytest.fixture(scope="module")
def history():
    rng = random.Random(4)
    rows = []
    for road in (1, 1, 1, 2, 3, None):
        at = START
        for _ in range(60):
            at += rng.choice([GAP, GAP, GAP + timedelta(microseconds=1), timedelta(minutes=3), timedelta(hours=9)])
            rows.append((road, at, rng.choice([3, 5, 29, 30, None]), 100))
    rows += [(road, at, 2, 100) for road, at, *_ in rows[::7]]  # restored again with another speed
    return rows + rows[::5]


def expected(history):
    severe = defaultdict(dict)
    for road, at, speed, free in history:
        if road is not None and speed is not None and speed < 0.3 * free:
            severe[road][at] = min(speed, severe[road].get(at, speed))
    out = []
    for road, readings in severe.items():
        spell = []
        for at in sorted(readings):
            if spell and at - spell[-1] > GAP:
                out.append((road, spell))
                spell = []
            spell.append(at)
        out.append((road, spell))
    return sorted((road, s[0], s[-1], len(s), min(severe[road][at] for at in s)) for road, s in out)


def found(frame):
    return sorted((r[0], r[1].astimezone(UTC), r[2].astimezone(UTC), r[3], r[4]) for r in frame.collect())


@pytest.mark.parametrize("order", ["by time", "backwards", "shuffled"])
def test_order_and_stops_change_nothing(spark, history, tmp_path, order):
    rows = sorted(history, key=lambda r: r[1], reverse=order == "backwards")
    if order == "shuffled":
        random.Random(1).shuffle(rows)
    source, sink = str(tmp_path / "source"), str(tmp_path / "reports")
    for part in range(4):
        new = spark.createDataFrame(rows[part::4] if order == "shuffled" else rows[part * len(rows) // 4 : (part + 1) * len(rows) // 4], SCHEMA)
        new.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        alerts.congestion_alerts(stream, sink, str(tmp_path / "checkpoint"))
    assert found(alerts.final_alerts(spark, sink)) == expected(history)


def test_alerts_are_reported_while_they_last(spark, tmp_path):
    source, sink = str(tmp_path / "source"), str(tmp_path / "reports")
    minutes = [0, 30, 15]  # the last one joins two alerts
    for minute in minutes:
        row = (1, START + timedelta(minutes=minute), 5, 100)
        spark.createDataFrame([row], SCHEMA).write.mode("append").parquet(source)
        alerts.congestion_alerts(spark.readStream.schema(SCHEMA).parquet(source), sink, str(tmp_path / "checkpoint"))
    reports = spark.read.parquet(sink).select("started_at", "ended_at", "reading_count").collect()
    spans = {tuple((t.astimezone(UTC) - START) // timedelta(minutes=1) for t in r[:2]) + (r[2],) for r in reports}
    assert spans == {(0, 0, 1), (30, 30, 1), (0, 30, 3)}


def test_spells_over_midnight(spark, history):
    rows = [(r[0], r[1], r[2]) for r in history if r[0] and r[2] and r[2] < 30]
    readings = spark.createDataFrame(rows, "road_id long, at timestamp, speed int")
    result = spells(readings, ["road_id"], "at", "speed", 20 * 60 * 1_000_000)
    assert found(result.select("road_id", "started_at", "ended_at", "readings", "lowest")) == expected(history)
