"""The log dashboard over made-up entries against a plain count of every window."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from roadpulse.plans import log_panels
from roadpulse.plans.app_logs import app_entries

START = datetime(2026, 3, 5, 23, 50, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
RECORDS = "ts_ns long, received_at timestamp, level string, job string, component string, service_name string, stage string, message string"


@pytest.fixture(scope="module")
def records():
    rng = random.Random(2)
    rows = []
    for _ in range(600):
        # whole minutes are the borders of the windows, so many entries lie on them
        ts = START + rng.choice([timedelta(minutes=rng.randint(0, 40)), timedelta(seconds=rng.random() * 2400)])
        level = rng.choice(["INFO", "error", "CRITICAL", "WARNING"])
        text = rng.choice(["all well", "an Error was met", "no ERROR", "fine"])
        rows.append((
            int(ts.timestamp()) * 10**9 + ts.microsecond * 1000, ts + timedelta(hours=rng.choice([0, 1, 200])), level,
            rng.choice(["a", "a", "b"]), rng.choice(["api", "db"]), "svc", rng.choice(["s1", "s1", "s2", "", None]),
            f"2026-03-05 - {level.upper()} - {text}",
        ))
    return rows


def expected(records, after, until, job="a", component="api", stage="s1"):
    entries = []
    for ns, received, level, of_job, of_component, _, of_stage, message in records:
        ts = datetime.fromtimestamp(ns // 10**9, UTC) + timedelta(microseconds=ns % 10**9 // 1000)
        if of_job == job and received - ts <= timedelta(hours=168):
            of_stage = "unknown" if of_stage is None else of_stage
            line = [level.upper(), message.split(" - ")[-1], of_stage]
            entries.append((ts, level.upper(), of_component, of_stage, line))
    out, t = Counter(), after.replace(second=0, microsecond=0)
    while t <= until:
        for ts, level, of_component, of_stage, line in entries:
            if t > after and t - 5 * MINUTE < ts <= t:
                out["components", of_component, t] += 1
                if of_component == component and of_stage:
                    out["stage_volume", of_stage, t] += 1
                    out["stage_errors", of_stage, t] += any(re.search("(?i)error|CRITICAL", v) for v in line)
                if of_component == component and of_stage == stage:
                    out["levels", level, t] += 1
                    out["error_lines", level, t] += any(re.search("ERROR|CRITICAL", v) for v in line)
        t += MINUTE
    chosen = [e for e in entries if e[2] == component and e[3] == stage and after < e[0] <= until]
    errors = sum(e[1] in ("ERROR", "CRITICAL") for e in chosen)
    found = {k: float(n) for k, n in out.items() if n}
    return found | {("error_percentage", "all", until): 100 * errors / len(chosen) if chosen else 0.0}


def test_every_range_is_answered_from_the_store(spark, records, tmp_path):
    store = log_panels.LogStore(str(tmp_path / "store"))
    entries = app_entries(spark.createDataFrame(records, RECORDS))
    # entries that arrive in parts, of which the second also falls into earlier minutes
    store.add(entries.where("ts_ns % 3 = 0"))
    store.add(entries.where("ts_ns % 3 != 0"))
    ranges = [(0, 40), (7, 12), (9.5, 30.25), (10.2, 10.7), (-30, -20), (25, 25)]
    for first, last in ranges:
        after, until = START + first * MINUTE, START + last * MINUTE
        shown = log_panels.dashboard(spark, store, "a", "api", "s1", after, until)
        rows = {(r.panel, r.series, r.eval_ts.astimezone(UTC)): r.value for r in shown.collect()}
        assert rows == pytest.approx(expected(records, after, until))
        whole = float(first).is_integer() and float(last).is_integer()
        assert all("/minutes/" in f for f in shown.inputFiles()) == whole


def test_no_entries(spark, tmp_path):
    store = log_panels.LogStore(str(tmp_path / "store"))
    store.add(app_entries(spark.createDataFrame([], RECORDS)))
    shown = log_panels.dashboard(spark, store, "a", "api", "s1", "2026-03-01", "2026-03-02").collect()
    assert [tuple(r)[:2] + (r.value,) for r in shown] == [("error_percentage", "all", 0.0)]
