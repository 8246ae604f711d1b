"""Boundary cases worked out by hand, one per rule."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.geo import geodesic_m, sampling_interval_m
from roadpulse.functions.logs import message_text, task_line_parts, task_path_parts
from roadpulse.functions.urls import redact_key
from roadpulse.operators.thinning import kept_points
from roadpulse.operators.windows import count_over_time
from roadpulse.plans import api_usage, app_logs, readings, warehouse
from roadpulse.sources import messages

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def _elements(spark, rows):
    schema = ("probe_id bigint, pos int, elem_type string, elem_id bigint, lat double, lon double, "
              "node_ids array<bigint>, tags string, fetched_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_sampling_interval(spark):
    df = spark.createDataFrame([(0,), (2500,), (2505,), (20000,), (50000,), (None,)], "n bigint")
    got = [r.i for r in df.select(sampling_interval_m(F.col("n")).alias("i")).collect()]
    assert got == [250.0, 250.0, 250.5, 2000.0, 2000.0, 250.0]


def test_geodesic_equator(spark):
    d = spark.range(1).select(geodesic_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(0.001)).alias("d")).first().d
    assert d == pytest.approx(111.3195, abs=1e-4)
    wrap = spark.range(1).select(geodesic_m(F.lit(0.0), F.lit(179.9999), F.lit(0.0), F.lit(-179.9999)).alias("d")).first().d
    assert wrap == pytest.approx(22.26, abs=0.01)


def _thin(spark, lons, interval=250.0):
    pts = [{"latitude": 0.0, "longitude": float(x)} for x in lons]
    df = spark.createDataFrame([(pts, interval)], "points array<struct<latitude:double,longitude:double>>, iv double")
    return [k.point_idx for k in df.select(kept_points(F.col("points"), F.col("iv")).alias("k")).first().k]


def test_thinning_examples(spark):
    assert _thin(spark, [i * 0.001 for i in range(8)]) == [0, 3, 6]
    assert _thin(spark, [0, 0.002, 0, 0.002]) == [0]
    assert _thin(spark, [0, 0.002247]) == [0, 1]
    assert _thin(spark, []) == []
    assert _thin(spark, [5.0]) == [0]


def test_congestion_classes(spark):
    speeds = [(100, 100), (99, 100), (50, 100), (49, 100), (30, 100), (29, 100), (0, 0), (None, 10), (10, None)]
    df = spark.createDataFrame(speeds, "c int, f int")
    got = [r.k for r in df.select(readings.congestion("c", "f").alias("k")).collect()]
    assert got == ["Free Flow", "Moderate", "Moderate", "Heavy", "Heavy", "Severe", "Free Flow", None, None]


def test_weather_defaults_and_failures(spark):
    t = ts("2026-03-02 10:00:00")
    rows = [(0, 1, 0, t, 200, "{}"), (0, 2, 0, t, 500, "{}"), (0, 2, 1, t, None, None),
            (0, 3, 0, t, 429, "{}"), (0, 3, 1, t, 200, '{"current": {"condition": {"text": "Sunny "}, "temp_c": 3}}')]
    df = spark.createDataFrame(rows, "req_partition int, req_offset bigint, attempt int, fetched_at timestamp, status int, body string")
    got = {r.req_offset: (r.ok, r.weather_conditions, r.temperature, r.humidity) for r in readings.weather_readings(df).collect()}
    assert got[1] == (True, "Unknown", 0.0, 0.0)
    assert got[2] == (False, None, None, None)
    assert got[3] == (True, "Sunny ", 3.0, 0.0)


def test_earliest_success_is_never_replaced(spark):
    rows = [(0, 1, ts("2026-03-02 10:00:00"), 200, "a"), (0, 1, ts("2026-03-02 10:00:05"), 200, "b"),
            (0, 2, ts("2026-03-02 10:00:00"), 500, "x"), (0, 2, ts("2026-03-02 10:00:09"), None, None)]
    df = spark.createDataFrame(rows, "req_partition int, req_offset bigint, fetched_at timestamp, status int, body string")
    from roadpulse.functions.replies import choose_reply

    got = {r.req_offset: (r.ok, r.body) for r in choose_reply(df, ["req_partition", "req_offset"]).collect()}
    assert got == {1: (True, "a"), 2: (False, None)}


def _records(spark, values):
    rows = [("road-topic", 0, i, ts("2026-03-02 00:00:00") + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")


def test_road_messages_decode_shapes(spark):
    obj = {"name": "A", "start_lat": 1.0, "start_lon": 2.0, "end_lat": 3.0, "end_lon": 4.0}
    values = [json.dumps([obj, obj | {"name": "B"}]).encode(), json.dumps(obj).encode(), b"[]", None, b"not json",
              b'{"error": "x"}', json.dumps([1, obj]).encode()]
    got, rejects = messages.decode_road_messages(_records(spark, values))
    rows = sorted((r.offset, r.pos, r.name) for r in got.collect())
    assert rows == [(0, 0, "A"), (0, 1, "B"), (1, 0, "A"), (6, 1, "A")]
    bad = sorted((r.offset, r.reason) for r in rejects.collect())
    assert [o for o, _ in bad] == [3, 4, 5, 6]


def test_health_boundaries(spark):
    as_of = "2026-03-30 00:00:00"
    t = spark.createDataFrame(
        [("a", ts("2026-03-29 23:40:00")), ("b", ts("2026-03-29 23:39:59"))], "k string, t timestamp"
    )
    empty = spark.createDataFrame([], "k string, t timestamp")
    got = {r.table_name: (r.row_count, r.stale) for r in warehouse.table_health_frame(
        spark, [("fresh", t.filter("k = 'a'"), "t"), ("old", t.filter("k = 'b'"), "t"), ("empty", empty, "t")], as_of
    ).collect()}
    assert got == {"fresh": (1, False), "old": (1, True), "empty": (0, True)}


def test_failure_streak_example(spark):
    statuses = [200, 500, 500, None, 429, 500, 200]
    rows = [(i + 1, ts("2026-03-02 10:00:00") + dt.timedelta(seconds=3 * i), "tomtom", "flow", s, "u") for i, s in enumerate(statuses)]
    df = spark.createDataFrame(rows, "call_id bigint, called_at timestamp, api string, endpoint string, status int, url string")
    got = [(r.failures, r.is_down) for r in api_usage.failure_streak_frame(df).orderBy("call_id").collect()]
    assert got == [(0, False), (1, False), (2, False), (3, False), (4, False), (5, True), (0, False)]
    day = {r.api: (r["count"], r.failures, r.is_down) for r in api_usage.status_daily_frame(df.filter("call_id <= 5")).collect()}
    assert day["tomtom"] == (1, 4, False) and day["weather"] == (0, 0, False)


def test_app_message_text(spark):
    df = spark.createDataFrame(
        [("2024-01-01 10:00:00,123 - ERROR - insert failed - retrying",), ("no marker",), ("x - INFO -  a b \nTraceback",)], "m string"
    )
    assert [r.t for r in df.select(message_text(F.col("m")).alias("t")).collect()] == ["insert failed - retrying", None, "a b"]


def test_task_line_and_path(spark):
    df = spark.createDataFrame(
        [("[2024-01-01T15:30:00.123+0530] {task.py:42} ERROR - lookup failed",), ("[2024-01-01T15:30:00.123+0530]  {t} INFO - x",), ("",)],
        "line string",
    )
    got = [tuple(r.p) for r in df.select(task_line_parts(F.col("line")).alias("p")).collect()]
    assert got[0] == (dt.datetime(2024, 1, 1, 10, 0, 0, 123000), "ERROR", "lookup failed")
    assert got[1] == (None, None, "[2024-01-01T15:30:00.123+0530]  {t} INFO - x")
    assert got[2] == (None, None, "")
    paths = spark.createDataFrame(
        [("logs/dag_id=roads/run_id=manual_1/task_id=fetch/map_index=3/attempt=1.log",), ("logs/other.log",)], "p string"
    )
    parts = [tuple(r.x) for r in paths.select(task_path_parts(F.col("p")).alias("x")).collect()]
    assert parts == [("roads", "manual_1", "fetch", "3", "1"), (None, None, None, None, None)]


def test_task_lines_and_paths_of_odd_shapes(spark):
    time = "[2024-01-01T15:30:00.123+0530]"
    lines = {
        f"{time} {{a] {{b}} INFO - x - y\nz": ("INFO", "x - y\nz"),
        f"{time} {{}} ERROR - ": ("ERROR", ""),
        f"{time} {{a}}b}} INFO - x": None,
        f"{time} {{a}} Info - x": None,
        f"{time} {{a}}  INFO - x": None,
        f"{time} {{a}} INFO x": None,
        f" {time} {{a}} INFO - x": None,
        "[yesterday] {a} INFO - x": None,
    }
    df = spark.createDataFrame([(k,) for k in lines] + [(None,)], "line string")
    got = {r.line: (r.p.log_level, r.p.message) for r in df.select("line", task_line_parts("line").alias("p")).collect()}
    assert got == {k: v or (None, k) for k, v in lines.items()} | {None: (None, None)}
    none = (None,) * 5
    paths = {
        "dag_id=a=b/run_id=r/task_id=t/attempt=12.log": ("a=b", "r", "t", None, "12"),
        "x/dag_id=q/my dag_id=a/run_id=r/task_id=t/attempt=1.log.gz": ("a", "r", "t", None, "1"),
        "dag_id=a/run_id=r/task_id=t/map_index=x/attempt=1.log": none,
        "dag_id=/run_id=r/task_id=t/attempt=1.log": none,
        "dag_id=a/run_id=r/task_id=t/attempt=1x.log": none,
        "dag_id=a/task_id=t/run_id=r/attempt=1.log": none,
        "": none,
        None: none,
    }
    df = spark.createDataFrame([(k,) for k in paths], "path string")
    assert {r.path: tuple(r.p) for r in df.select("path", task_path_parts("path").alias("p")).collect()} == paths


def _app_records(spark, rows):
    schema = ("ts_ns bigint, received_at timestamp, level string, job string, component string, service_name string, "
              "stage string, message string")
    return spark.createDataFrame(rows, schema)


def _ns(s: str) -> int:
    return int(ts(s).timestamp()) * 1_000_000_000


def test_error_meanings_and_percentage(spark):
    base = ("traffic_consumer", "api", "svc", "tomtom_api")
    rows = [
        (_ns("2026-03-10 10:00:00"), ts("2026-03-10 10:00:01"), "INFO", *base, "2026-03-10 10:00:00,000 - INFO - no error"),
        (_ns("2026-03-10 10:01:00"), ts("2026-03-10 10:01:01"), "ERROR", *base, "2026-03-10 10:01:00,000 - ERROR - boom"),
        (_ns("2026-03-10 10:02:00"), ts("2026-03-10 10:02:01"), "info", *base, "2026-03-10 10:02:00,000 - INFO - fine"),
        (_ns("2026-03-10 10:03:00"), ts("2026-03-10 10:03:01"), "DEBUG", *base, "2026-03-10 10:03:00,000 - DEBUG - dbg"),
        (_ns("2026-03-01 10:03:00"), ts("2026-03-09 10:03:01"), "ERROR", *base, "late"),
    ]
    entries = app_logs.app_entries(_app_records(spark, rows))
    assert entries.count() == 4
    ci = {r.message for r in app_logs.filter_lines(entries, "(?i)error|CRITICAL").collect()}
    cs = {r.message for r in app_logs.filter_lines(entries, "CRITICAL|ERROR").collect()}
    assert ci == {"no error", "boom"} and cs == {"boom"}
    pct = {r.log_type: r.value for r in app_logs.error_percentage_frame(entries).collect()}
    assert pct == {app_logs.ERROR_COUNT: 1.0, app_logs.TOTAL_COUNT: 4.0, app_logs.ERROR_SHARE: 25.0}
    none = {r.log_type: r.value for r in app_logs.error_percentage_frame(entries.filter("false")).collect()}
    assert set(none.values()) == {0.0}


def test_trailing_window_edges(spark):
    df = spark.createDataFrame([(ts("2026-03-10 10:00:00"),), (ts("2026-03-10 10:05:00"),)], "ts timestamp").withColumn("g", F.lit("x"))
    got = {r.eval_ts: r.entry_count for r in count_over_time(df, ["g"], "5 minutes", "1 minute").collect()}
    assert got[dt.datetime(2026, 3, 10, 10, 5)] == 1
    assert got[dt.datetime(2026, 3, 10, 10, 0)] == 1
    assert got[dt.datetime(2026, 3, 10, 10, 4)] == 1
    assert dt.datetime(2026, 3, 10, 10, 10) not in got


def test_db_log_split_and_redact(spark):
    df = spark.createDataFrame([(1, "2024-01-01 10:00:00,123 - ERROR - insert failed - retrying"), (2, "short")], "ts_ns bigint, message string")
    got = [tuple(r)[1:] for r in app_logs.db_log_frame(df.withColumn("job", F.lit("db_writer")), "db_writer").orderBy("ts_ns").collect()]
    assert got == [("2024-01-01 10:00:00,123", "ERROR", "insert failed"), ("short", None, None)]
    urls = spark.createDataFrame([("https://h/x?point=1&key=abc&y=2",), ("https://h/x?KEY=&monkey=1",), ("https://h/x?a=1&key=****",)], "u string")
    safe = [r.s for r in urls.select(redact_key("u").alias("s")).collect()]
    assert safe == ["https://h/x?point=1&key=****&y=2", "https://h/x?KEY=****&monkey=1", "https://h/x?a=1&key=****"]


def test_message_tail_keeps_last_ten(spark):
    values = [f"m{i}".encode() for i in range(1, 13)]
    tail = messages.tail_messages(_records(spark, values), 10).orderBy("rank").collect()
    assert [r.value for r in tail] == [f"m{i}" for i in range(12, 2, -1)]


def test_param_map_redaction_and_bands(spark):
    from roadpulse.functions.urls import redact_params
    from roadpulse.operators.windows import band

    df = spark.createDataFrame([({"key": "s3cret", "q": "1", "KEY": "x", "monkey": "y"}, 5), ({"q": "2"}, 100)], "p map<string,string>, v int")
    rows = df.select(redact_params("p").alias("p"), band(F.col("v"), [(10, "orange"), (100, "red")], "green").alias("b")).collect()
    assert rows[0].p == {"q": "1", "monkey": "y"} and rows[0].b == "green"
    assert rows[1].p == {"q": "2"} and rows[1].b == "red"
