"""Properties: accuracy against Vincenty, the walk against a plain loop, replays,
partition independence, stream equals batch across restarts, and plan shape."""

from __future__ import annotations

import math
import os
import random
import shutil
import tempfile
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import mismatch
from roadpulse.functions.geo import exact_geodesic_m, geodesic_m
from roadpulse.operators.thinning import kept_points
from roadpulse.plans import api_usage, traffic, warehouse
from roadpulse.plans.reference_sql import reference_sql
from roadpulse.session import job_folder
from roadpulse.sources.tables import read_table
from roadpulse.streaming import jobs as streaming
from roadpulse.streaming.common import add_summary, file_stream, read_summaries

A = 6378137.0
FL = 1 / 298.257223563
B = A * (1 - FL)


def vincenty(lat1, lon1, lat2, lon2) -> float:
    """Vincenty's inverse formula on WGS-84 (1975), in metres."""
    if lat1 == lat2 and lon1 == lon2:
        return 0.0
    L = math.radians(((lon2 - lon1 + 180) % 360) - 180)
    U1 = math.atan((1 - FL) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - FL) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sinl, cosl = math.sin(lam), math.cos(lam)
        sin_s = math.hypot(cosU2 * sinl, cosU1 * sinU2 - sinU1 * cosU2 * cosl)
        if sin_s == 0:
            return 0.0
        cos_s = sinU1 * sinU2 + cosU1 * cosU2 * cosl
        sigma = math.atan2(sin_s, cos_s)
        sin_a = cosU1 * cosU2 * sinl / sin_s
        cos2a = 1 - sin_a**2
        cos2sm = cos_s - 2 * sinU1 * sinU2 / cos2a if cos2a else 0.0
        C = FL / 16 * cos2a * (4 + FL * (4 - 3 * cos2a))
        prev = lam
        lam = L + (1 - C) * FL * sin_a * (sigma + C * sin_s * (cos2sm + C * cos_s * (-1 + 2 * cos2sm**2)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = cos2a * (A**2 - B**2) / B**2
    Ak = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    Bk = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = Bk * sin_s * (cos2sm + Bk / 4 * (cos_s * (-1 + 2 * cos2sm**2) - Bk / 6 * cos2sm * (-3 + 4 * sin_s**2) * (-3 + 4 * cos2sm**2)))
    return B * Ak * (sigma - ds)


def test_distance_matches_vincenty(spark):
    rng = random.Random(7)
    hops = []
    for _ in range(3000):
        lat = rng.uniform(-80, 80)
        lon = rng.uniform(-180, 180)
        d = rng.uniform(1, 2500)
        brg = rng.uniform(0, 2 * math.pi)
        lat2 = lat + math.degrees(d * math.cos(brg) / 6.36e6)
        lon2 = lon + math.degrees(d * math.sin(brg) / (6.39e6 * math.cos(math.radians(lat))))
        lon2 = ((lon2 + 180) % 360) - 180
        hops.append((lat, lon, lat2, lon2))
    df = spark.createDataFrame(hops, "a double, b double, c double, d double")
    got = [r.m for r in df.select(geodesic_m("a", "b", "c", "d").alias("m")).collect()]
    for (a, b, c, d), m in zip(hops, got):
        ref = vincenty(a, b, c, d)
        assert abs(m - ref) <= max(1e-6 * ref, 1e-3), (a, b, c, d, m, ref)


def test_exact_distance_matches_vincenty_everywhere(spark):
    rng = random.Random(8)
    hops = []
    for _ in range(3000):
        lat, lon = rng.choice([rng.uniform(-90, 90), rng.uniform(89.5, 90), 0.0]), rng.choice([rng.uniform(-180, 180), 179.9])
        d = 10 ** rng.uniform(0, 5)
        lat2 = min(lat + math.degrees(rng.uniform(-d, d) / 6.4e6), 90.0)
        east = math.degrees(rng.uniform(-d, d) / (6.4e6 * max(math.cos(math.radians(lat)), 1e-3)))
        hops.append((lat, lon, lat2, ((lon + max(-90, min(east, 90)) + 180) % 360) - 180))
    df = spark.createDataFrame(hops, "a double, b double, c double, d double")
    got = [r.m for r in df.select(exact_geodesic_m("a", "b", "c", "d").alias("m")).collect()]
    for hop, m in zip(hops, got):
        ref = vincenty(*hop)
        assert abs(m - ref) <= 1e-6 * ref + 1e-7, (hop, m, ref)


def test_walk_equals_plain_loop(spark):
    rng = random.Random(11)
    routes, expected = [], []
    for r in range(300):
        lat, lon = rng.uniform(-70, 70), rng.uniform(-179.9, 179.9)
        pts = []
        for _ in range(rng.randint(0, 60)):
            pts.append((lat, lon))
            lat += rng.uniform(-0.003, 0.003)
            lon += rng.uniform(-0.003, 0.003)
        interval = rng.choice([250.0, 400.0, 1000.0, 2000.0])
        routes.append((r, [{"latitude": a, "longitude": b} for a, b in pts], interval))
        kept = []
        if pts:
            kept, last = [0], pts[0]
            for i, p in enumerate(pts[1:], start=1):
                if vincenty(last[0], last[1], p[0], p[1]) >= interval:
                    kept.append(i)
                    last = p
        expected.append(kept)
    df = spark.createDataFrame(routes, "r int, points array<struct<latitude:double,longitude:double>>, iv double")
    got = {row.r: [k.point_idx for k in row.k] for row in df.select("r", kept_points(F.col("points"), F.col("iv")).alias("k")).collect()}
    for r, exp in enumerate(expected):
        assert got[r][0:1] == exp[0:1]
        assert got[r] == exp, r


def test_replay_adds_nothing(spark, small_dir):
    wh = warehouse.loaded_warehouse(spark, small_dir)
    before_t = sorted(wh.traffic(spark).collect())
    before_w = sorted(wh.weather(spark).collect())
    warehouse.load_observations(spark, wh, traffic.observations_from_tables(spark, small_dir))
    assert sorted(wh.traffic(spark).collect()) == before_t
    assert sorted(wh.weather(spark).collect()) == before_w
    bad = warehouse.integrity_violations(wh.traffic(spark), wh.roads(spark), wh.weather(spark))
    assert bad.count() == 0


def test_delete_cascade_twice_equals_once(spark, small_dir):
    wh = warehouse.loaded_warehouse(spark, small_dir)
    ids = read_table(spark, small_dir, "roads").filter("road_id % 3 = 0").select("road_id")
    n_weather = wh.weather(spark).count()
    warehouse.delete_roads(spark, wh, ids)
    once = sorted(wh.traffic(spark).collect())
    warehouse.delete_roads(spark, wh, ids)
    assert sorted(wh.traffic(spark).collect()) == once
    assert all(r.road_id % 3 != 0 for r in once)
    assert wh.weather(spark).count() == n_weather
    assert wh.roads(spark).filter("road_id % 3 = 0").count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(traffic.congestion_by_road(spark, small_dir).collect())
        s1 = sorted(api_usage.api_failure_streak(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(traffic.congestion_by_road(spark, small_dir).collect())
        s2 = sorted(api_usage.api_failure_streak(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and s1 == s2


def _split_table(src: str, dest: str, parts: int) -> list[str]:
    """Write a table as several files, in row order, so a stream sees several batches."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    names = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    return names


def _staged_stream(tmp: str, src: str, parts: int = 4):
    """Files are staged elsewhere and moved in two rounds, for a stop and restart."""
    staged, live = os.path.join(tmp, "staged"), os.path.join(tmp, "live")
    files = _split_table(src, staged, parts)
    os.makedirs(live, exist_ok=True)
    return files, live


def _release(files, live, which):
    for f in which:
        shutil.copy(files[f], os.path.join(live, os.path.basename(files[f])))


def test_api_status_stream_equals_batch_after_restart(spark, mid_dir):
    tmp = tempfile.mkdtemp(prefix="run-stream-")
    calls = read_table(spark, mid_dir, "api_calls")
    files, live = _staged_stream(tmp, os.path.join(mid_dir, "api_calls.parquet"))
    sink, ckpt = f"{tmp}/sink", f"{tmp}/ckpt"
    _release(files, live, [0, 1])
    streaming.api_status(file_stream(spark, live, calls.schema, 1), sink, ckpt)
    _release(files, live, [2, 3])
    streaming.api_status(file_stream(spark, live, calls.schema, 1), sink, ckpt)
    got = streaming.api_status_table(spark, sink, calls)
    assert sorted(got.collect()) == sorted(api_usage.status_daily_frame(calls).collect())


def test_log_metrics_stream_equals_batch_after_restart(spark, mid_dir):
    tmp = tempfile.mkdtemp(prefix="run-stream-")
    recs = read_table(spark, mid_dir, "app_log_records")
    files, live = _staged_stream(tmp, os.path.join(mid_dir, "app_log_records.parquet"))
    sink, ckpt = f"{tmp}/sink", f"{tmp}/ckpt"
    _release(files, live, [0, 1])
    streaming.log_metrics(file_stream(spark, live, recs.schema, 1), sink, ckpt)
    _release(files, live, [2, 3])
    streaming.log_metrics(file_stream(spark, live, recs.schema, 1), sink, ckpt)
    got = streaming.log_metrics_table(spark, sink)
    sql = reference_sql()["stream_log_metrics"]
    problem = mismatch(got, sql, mid_dir)
    assert problem is None, problem


def test_traffic_stream_equals_batch_after_restart(spark, small_dir):
    tmp = tempfile.mkdtemp(prefix="run-stream-")
    reqs = read_table(spark, small_dir, "traffic_requests")
    files, live = _staged_stream(tmp, os.path.join(small_dir, "traffic_requests.parquet"))
    wh = warehouse.Warehouse(job_folder(spark, "enrich-test"))
    args = (
        read_table(spark, small_dir, "roads"),
        read_table(spark, small_dir, "route_responses"),
        read_table(spark, small_dir, "weather_responses"),
        read_table(spark, small_dir, "flow_responses"),
        wh,
        f"{tmp}/ckpt",
    )
    _release(files, live, [0, 1])
    streaming.traffic_enrich(file_stream(spark, live, reqs.schema, 1), *args)
    _release(files, live, [2, 3])
    streaming.traffic_enrich(file_stream(spark, live, reqs.schema, 1), *args)
    batch = warehouse.loaded_warehouse(spark, small_dir)
    assert sorted(wh.traffic(spark).collect()) == sorted(batch.traffic(spark).collect())
    assert sorted(wh.weather(spark).collect()) == sorted(batch.weather(spark).collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, small_dir):
    plan = _plan(api_usage.redact_request_keys(spark, small_dir))
    assert "ReadSchema: struct<call_id:bigint,url:string>" in plan


def test_batch_that_is_run_again_counts_once(spark):
    folder = tempfile.mkdtemp(prefix="run-again-")
    write = add_summary(f"{folder}/sums", lambda batch: batch.groupBy("k").count())
    for batch, rows in ((0, 3), (0, 5), (1, 2)):
        write(spark.range(rows).selectExpr("1 AS k"), batch)
    total = read_summaries(spark, f"{folder}/sums", "k int, count bigint").groupBy("k").sum("count")
    assert [tuple(r) for r in total.collect()] == [(1, 7)]


def test_entry_dated_ahead_shuts_out_no_other(spark):
    """Made-up records: the first one is dated 30 days ahead, the others come in a later batch."""
    folder = tempfile.mkdtemp(prefix="run-ahead-")
    ahead, now = datetime(2026, 4, 10), datetime(2026, 3, 10)
    schema = "ts_ns long, received_at timestamp, level string, job string, component string, service_name string, stage string, message string"
    for at in (ahead, now, now):
        row = (int(at.replace(tzinfo=UTC).timestamp()) * 10**9, now, "INFO", "j", "c", "s", None, "x")
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{folder}/live")
        streaming.log_metrics(file_stream(spark, f"{folder}/live", schema), f"{folder}/sums", f"{folder}/ckpt")
    counts = {r.eval_ts: r.entry_count for r in streaming.log_metrics_table(spark, f"{folder}/sums").collect()}
    assert (counts[ahead], counts[now], len(counts)) == (1, 2, 10)
