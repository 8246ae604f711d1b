"""Live service calls through an injected transport, checked with a made-up service."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadpulse.plans.readings import weather_readings
from roadpulse.sources.services import fetch_replies


def made_up_weather():
    """Made up for the test: odd offsets fail twice first, offset 4 always fails, others reply."""
    calls: dict[int, int] = {}

    def transport(req: dict):
        import json

        off = int(req["req_offset"])
        if off == 4:
            return 503, "{}"
        calls[off] = calls.get(off, 0) + 1
        if off % 2 == 1 and calls[off] <= 2:
            raise ConnectionError("made-up outage")
        return 200, json.dumps({"current": {"condition": {"text": f"c{off}"}, "temp_c": off, "humidity": 50}})

    return transport


def test_fetch_stops_at_first_success_and_feeds_parsing(spark):
    reqs = spark.createDataFrame([(0, i) for i in range(6)], "req_partition int, req_offset bigint").coalesce(1)
    replies = fetch_replies(reqs, made_up_weather(), ["req_partition", "req_offset"], max_attempts=3).cache()
    attempts = {r.req_offset: r.n for r in replies.groupBy("req_offset").agg(F.count("*").alias("n")).collect()}
    assert attempts == {0: 1, 1: 3, 2: 1, 3: 3, 4: 3, 5: 3}
    assert replies.filter("req_offset = 1 AND attempt < 2").filter(F.col("status").isNotNull()).count() == 0
    got = {r.req_offset: (r.ok, r.weather_conditions) for r in weather_readings(replies).collect()}
    assert got[1] == (True, "c1") and got[4] == (False, None) and got[2] == (True, "c2")
