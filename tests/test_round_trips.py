"""Jobs whose text output has free formatting: parse it back and compare with the rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions.logs import message_text
from roadpulse.plans import app_logs, routes, warehouse
from roadpulse.sources import messages
from roadpulse.sources.tables import read_table
from roadpulse.streaming import jobs as streaming
from roadpulse.streaming.common import file_stream


def test_push_entries_parse_to_the_stated_objects(spark, small_dir):
    recs = read_table(spark, small_dir, "app_log_records")
    rows = app_logs.log_push_encode(spark, small_dir).collect()
    src = recs.select(
        "ts_ns", F.upper("level").alias("lv"), "job", "component", "service_name",
        F.coalesce("stage", F.lit("unknown")).alias("st"), message_text(F.col("message")).alias("msg"),
    ).collect()
    assert len(rows) == len(src)
    by_ts = {}
    for r in src:
        by_ts.setdefault(str(r.ts_ns), []).append(r)
    for row in rows:
        line = json.loads(row.line)
        assert set(line) == {"level", "message", "timestamp", "stage"}
        cands = by_ts[row.ts_ns]
        assert any(line["level"] == c.lv and line["message"] == c.msg and line["stage"] == c.st for c in cands)
        t = dt.datetime.fromtimestamp(int(row.ts_ns) // 1_000_000_000, dt.timezone.utc)
        assert line["timestamp"] == t.strftime("%Y-%m-%d %H:%M:%S")
        assert set(row.labels) == {"level", "job", "component", "service_name", "stage"}
        payload = json.loads(row.payload)
        assert payload == {"streams": [{"stream": dict(row.labels), "values": [[row.ts_ns, row.line]]}]}


def test_ingest_writes_partitioned_logs(spark, small_dir):
    out = app_logs.app_log_ingest(spark, small_dir)
    assert out.count() == app_logs.entries_from_tables(spark, small_dir).count()
    lines = [json.loads(r.line) for r in out.select("line").collect()]
    assert all(set(x) == {"level", "message", "timestamp", "stage"} for x in lines)


def test_jitter_is_bounded_repeatable_and_varied(spark, small_dir):
    a = routes.jitter_probe_points(spark, small_dir)
    rows = a.collect()
    assert rows
    offs = set()
    for r in rows:
        da = r.query_lat - r.latitude
        db = ((r.query_lon - r.longitude + 180) % 360) - 180
        assert abs(da) <= 0.0005 + 1e-12 and abs(db) <= 0.0005 + 1e-12
        offs.add((round(da, 9), round(db, 9)))
    assert len(offs) > 1
    assert sorted(routes.jitter_probe_points(spark, small_dir).collect()) == sorted(rows)


def test_export_round_trips_csv_and_json(spark, small_dir):
    roads_df = read_table(spark, small_dir, "roads")
    odd = spark.createDataFrame(
        # Made-up names for the test: commas, quotes, non-Latin letters and trailing spaces.
        [(9001, 'Ring "Road", North ', 1.5, 2.5, 3.5, 4.5, dt.datetime(2026, 3, 2, 1, 2, 3, 456789, dt.timezone.utc)),
         (9002, "Улица Ленина", -0.0001, 179.99, 0.0, -180.0, dt.datetime(2026, 3, 2, 1, 2, 3, 1, dt.timezone.utc))],
        schemas.ROADS,
    )
    df = roads_df.unionByName(odd)
    folder = tempfile.mkdtemp(prefix="run-export-")
    csv_dir, json_dir = warehouse.export_table(df, folder)
    assert sorted(warehouse.read_export_csv(spark, csv_dir, schemas.ROADS).collect()) == sorted(df.collect())
    assert sorted(warehouse.read_export_json(spark, json_dir, schemas.ROADS).collect()) == sorted(df.collect())
    header = next(f for f in os.listdir(csv_dir) if f.endswith(".csv"))
    with open(os.path.join(csv_dir, header), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(schemas.columns(schemas.ROADS))


def test_integrity_check_finds_each_violation(spark, small_dir):
    wh = warehouse.loaded_warehouse(spark, small_dir)
    t = wh.traffic(spark)
    one = t.limit(1)
    broken = t.unionByName(one).unionByName(
        one.withColumn("road_id", F.lit(-5).cast("bigint")).withColumn("recorded_at", F.current_timestamp())
    ).unionByName(one.withColumn("weather_id", F.lit("nope")).withColumn("recorded_at", F.current_timestamp() + F.expr("INTERVAL 1 DAY")))
    reasons = {r.reason for r in warehouse.integrity_violations(broken, wh.roads(spark), wh.weather(spark)).collect()}
    assert reasons == {"unknown_road", "unknown_weather", "repeated_key"}


def test_console_lists_and_runs(spark, small_dir):
    df = warehouse.adhoc_sql(spark, small_dir, "SELECT count(*) AS n FROM traffic_data")
    assert df.first().n == warehouse.traffic_insert(spark, small_dir).count()
    names = {r.table_name for r in warehouse.list_tables(spark).collect()}
    assert {"roads", "weather_data", "traffic_data"} <= names


def test_message_tail_stream_merges_batches(spark, small_dir):
    import pyarrow.parquet as pq

    tmp = tempfile.mkdtemp(prefix="run-tail-")
    live = os.path.join(tmp, "live")
    os.makedirs(live)
    table = pq.read_table(os.path.join(small_dir, "traffic_requests.parquet"))
    n = table.num_rows
    for i in range(3):
        pq.write_table(table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), os.path.join(live, f"p{i}.parquet"))
    reqs = read_table(spark, small_dir, "traffic_requests")
    folder = os.path.join(tmp, "tail")
    streaming.message_tail_stream(file_stream(spark, live, reqs.schema, 1), folder, 10)
    last = max(int(f.split("-")[1]) for f in os.listdir(folder) if f.startswith("tail-"))
    got = spark.read.parquet(f"{folder}/tail-{last}").orderBy("rank").collect()
    exp = messages.tail_messages(reqs, 10).orderBy("rank").collect()
    assert [(r.partition, r.offset) for r in got] == [(r.partition, r.offset) for r in exp]


def test_rejects_are_kept_once(spark, small_dir):
    wh = warehouse.loaded_warehouse(spark, small_dir)
    rej = wh.rejects(spark)
    sources = {r.source for r in rej.collect()}
    assert "flow_points" in sources
    n = rej.count()
    bad_points = warehouse.point_rejects(read_table(spark, small_dir, "route_responses"), read_table(spark, small_dir, "flow_responses"))
    warehouse.write_rejects(spark, wh, "flow_points", bad_points, ["req_partition", "req_offset", "point_idx"])
    assert wh.rejects(spark).count() == n


def test_encoded_requests_written_as_records_decode_back(spark, small_dir):
    encoded = messages.encode_traffic_requests(read_table(spark, small_dir, "roads"))
    folder = tempfile.mkdtemp(prefix="run-records-")
    messages.write_records(messages.as_records(encoded, messages.TRAFFIC_TOPIC), folder)
    back = spark.read.parquet(folder)
    rows = back.select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), "key", "value",
    )
    ids = sorted(r.road_id for r in messages.decode_traffic_requests(rows).collect())
    assert ids == sorted(r.road_id for r in encoded.collect())
    assert {r.topic for r in back.select("topic").distinct().collect()} == {"traffic-topic"}
