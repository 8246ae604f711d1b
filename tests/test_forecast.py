"""The speed forecast on the test tables and on made-up roads."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import forecast
from roadpulse.session import use_utc

ROADS = "road_id long, start_lon double"
HISTORY = "road_id long, recorded_at timestamp, current_speed int"


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_better_than_the_median(spark, folder, request):
    error = forecast.speed_forecast_error(spark, request.getfixturevalue(folder)).first()
    assert error.hours > 100
    assert error.forecast_error < 0.7 * error.median_error


def test_every_road_and_hour_from_earlier_rows_only(spark, small_dir):
    use_utc(spark)
    history, roads = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("traffic_history", "roads"))
    cutoff = "2026-03-16 00:00:00"
    later = F.when(F.col("recorded_at") < cutoff, F.col("current_speed")).otherwise(F.lit(999)).cast("int")
    rows = forecast.forecast(history, roads, cutoff).collect()
    changed = forecast.forecast(history.withColumn("current_speed", later).repartition(7), roads, cutoff).collect()
    assert sorted(rows) == sorted(changed)
    assert len({(r.road_id, r.hour_start) for r in rows}) == len(rows) == 168 * roads.count()
    assert all(r.predicted_speed is not None and r.predicted_speed >= 0 for r in rows)


def test_daily_course_follows_the_sun(spark):
    """Two roads half a day apart, slow from 8 to 10 local time; a third one was seen only once, a fourth never."""
    use_utc(spark)
    rng = random.Random(3)
    start, rows = datetime(2026, 3, 2), []
    for hour in range(14 * 24):
        at = start + timedelta(hours=hour)
        for road, east, level in ((1, 0, 100), (2, 12, 40)):
            local = at + timedelta(hours=east)
            slow = local.weekday() < 5 and 8 <= local.hour < 10
            rows.append((road, at, level // 2 if slow else level + rng.randint(-1, 1)))
    rows += [(3, start + timedelta(hours=8), 30), (None, start, 5), (1, start, None), (99, start, 7)]
    roads = spark.createDataFrame([(1, 0.0), (2, 180.0), (3, 1.0), (4, None)], ROADS)
    found = forecast.forecast(spark.createDataFrame(rows, HISTORY), roads, "2026-03-16 00:00:00").collect()
    speeds = {(r.road_id, r.hour_start): r.predicted_speed for r in found}
    monday = datetime(2026, 3, 16)
    at8, at20, at12 = (monday + timedelta(hours=h) for h in (8, 20, 12))
    assert speeds[1, at8] == pytest.approx(50, abs=2) and speeds[1, at20] == pytest.approx(100, abs=2)
    assert speeds[2, at20] == pytest.approx(20, abs=2) and speeds[2, at8] == pytest.approx(40, abs=2)
    assert speeds[3, at8] == pytest.approx(30, abs=2) and speeds[3, at12] == pytest.approx(60, abs=3)
    assert speeds[4, at12] == pytest.approx(60, abs=3)


def test_no_history(spark):
    roads = spark.createDataFrame([(1, 0.0)], ROADS)
    found = forecast.forecast(spark.createDataFrame([], HISTORY), roads, "2026-03-16 00:00:00").collect()
    assert [r.predicted_speed for r in found] == [0.0] * 168
