"""Records and numbers that only look readable."""

from __future__ import annotations

import os
import random

from roadpulse.functions.json import is_json
from roadpulse.functions.logs import message_text, whole_match
from roadpulse.functions.replies import parse_flow
from roadpulse.operators.keyed_append import append_new
from roadpulse.plans import app_logs, warehouse
from roadpulse.session import job_folder
from roadpulse.sources.messages import decode_road_messages, decode_traffic_requests


def test_is_json(spark):
    texts = {
        '{"a": 1}': True, "{'a': 1}": False, '{"a": 1} more': False, "null": True, "3": True, "1,2": False,
        '{"a": 1, "a": 2}': True, "": False, '{"a": 1}], [': False, '[{"a"': False, None: False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", is_json(df["t"])).collect()} == texts


def records(spark, values):
    rows = [(0, k, None, v) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")


def test_bad_records_are_rejected(spark):
    requests = records(spark, [b'{"road_id": 5}', b"{'road_id': 5}", b'{"road_id": 5} x', b"\xff\xfe", None])
    assert {r["offset"]: r["road_id"] for r in decode_traffic_requests(requests).collect()} == {0: 5, 1: None, 2: None, 3: None, 4: None}
    roads, rejects = decode_road_messages(records(spark, [b'{"name": "A"}', b'{"name": "B"} x', b"\xff", b'{"name": "C", "name": "D"}']))
    assert {r["offset"] for r in roads.collect()} == {0, 3}
    assert {r["offset"] for r in rejects.collect()} == {1, 2}


def test_whole_numbers_with_a_point(spark):
    body = '{"flowSegmentData": {"currentSpeed": 45.0, "freeFlowSpeed": 50, "currentTravelTime": 1.5}}'
    df = spark.createDataFrame([(body,)], "b string")
    seg = df.select(parse_flow(df["b"]).alias("s")).first()["s"]
    assert (seg["current_speed"], seg["free_flow_speed"], seg["current_travel_time"]) == (45, 50, None)


def test_marker_after_a_space(spark):
    df = spark.createDataFrame([("retry- ERROR - foo - INFO - bar",)], "m string")
    assert df.select(message_text("m"), message_text("m", spaced=True)).first()[:] == ("foo - INFO - bar", "bar")


def test_replay_with_null_keys_adds_nothing(spark):
    path, schema = job_folder(spark, "replay"), spark.createDataFrame([], "a int, b int").schema
    rows = spark.createDataFrame([(1, None), (1, 2), (None, None)], schema)
    for _ in range(2):
        append_new(spark, rows, path, schema, ["a", "b"], [])
    assert spark.read.parquet(path).count() == 3


def test_empty_text_survives_the_csv_export(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, 'a "b"\n, c ')], "id int, name string")
    folder, _ = warehouse.export_table(df, job_folder(spark, "export"))
    assert sorted(map(tuple, warehouse.read_export_csv(spark, folder, df.schema).collect())) == [(1, ""), (2, None), (3, 'a "b"\n, c ')]


def test_log_replies(spark):
    body = '{"data": {"result": [{"stream": {"job": "x"}, "values": [["1", "{\\"a\\": 1}"], ["2", "plain"], ["3", "null"]]}, {"stream": {}}]}}'
    df = spark.createDataFrame([(1, "j", body), (2, "j", None), (3, "j", "error"), (4, "j", "{}")], "reply_id long, job string, body string")
    assert sorted(map(tuple, app_logs.decode_log_replies(df).collect())) == [(1, "j", "1", '{"a": 1}'), (1, "j", "3", "null")]


def test_a_load_sees_new_rows(spark, small_dir, tmp_path):
    """Requests that arrive later are in the next load of the same folder."""
    for name in os.listdir(small_dir):
        if name != "traffic_requests.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    requests = spark.read.parquet(f"{small_dir}/traffic_requests.parquet")
    target = str(tmp_path / "traffic_requests.parquet")
    requests.where("offset % 2 = 0").write.parquet(target)
    first = warehouse.traffic_insert(spark, str(tmp_path)).count()
    requests.where("offset % 2 = 1").write.mode("append").parquet(target)
    spark.catalog.refreshByPath(target)
    assert warehouse.traffic_insert(spark, str(tmp_path)).count() > first


def test_numbers_that_are_none(spark):
    df = spark.createDataFrame([("NaN",), ('{"a": NaN}',), ("1.5",)], "t string")
    assert [r[0] for r in df.select(is_json(df["t"])).collect()] == [False, False, True]


def test_text_elements_are_no_roads(spark):
    values = [b'["{\\"name\\": \\"T\\"}", {"name": "A"}, 3]', b'[{"name": "B"}]']
    good, rejects = decode_road_messages(records(spark, values))
    assert {(r["offset"], r["pos"], r["name"]) for r in good.collect()} == {(0, 1, "A"), (1, 0, "B")}
    assert {(r["offset"], r["pos"], r["reason"]) for r in rejects.collect()} == {(0, 0, "not_an_object"), (0, 2, "not_an_object")}


def test_pushed_text_follows_the_first_marker(spark):
    row = (10**18, None, "INFO", "j", "c", "s", None, "retry- ERROR - foo - INFO - bar")
    schema = "ts_ns long, received_at timestamp, level string, job string, component string, service_name string, stage string, message string"
    line = app_logs.push_entries(spark.createDataFrame([row], schema)).first()["line"]
    assert '"message":"foo - INFO - bar"' in line


def test_label_patterns_match_to_the_end(spark):
    df = spark.createDataFrame([("ERROR",), ("ERROR\n",), (None,)], "v string")
    assert [r[0] for r in df.select(whole_match(df["v"], "INFO|ERROR")).collect()] == [True, False, False]


def test_export_keeps_texts_that_look_like_null(spark, tmp_path):
    rows = [(k, t) for k, t in enumerate([None, r"\N", r"\\N", r"\\\N", "", "N", "a\\N", ' "x", '])]
    df = spark.createDataFrame(rows, "k int, t string")
    csv, _ = warehouse.export_table(df, str(tmp_path))
    assert sorted(tuple(r) for r in warehouse.read_export_csv(spark, csv, df.schema).collect()) == rows
