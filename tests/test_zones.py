"""Congestion zones against a comparison of all pairs of made-up places."""

from __future__ import annotations

import math
import random

import pytest

from roadpulse.operators.components import connected_components
from roadpulse.plans import zones
from test_properties import vincenty


def brute_force(places):
    zone = {p: p for p in places}

    def top(p):
        while zone[p] != p:
            p = zone[p]
        return p

    for i, a in enumerate(places):
        for b in places[:i]:
            if vincenty(*a, *b) <= 500:
                zone[max(top(a), top(b))] = min(top(a), top(b))
    return {p: top(p) for p in places}


def around(rng, lat, lon, n, metres):
    """Places spread over a square of about so many metres."""
    for _ in range(n):
        north, east = (rng.uniform(-metres, metres) / 2 for _ in range(2))
        wide = 111_000 * max(math.cos(math.radians(lat)), 1e-6)
        yield min(lat + north / 111_000, 90.0), (lon + east / wide + 180) % 360 - 180


@pytest.mark.parametrize(
    ("lat", "lon", "n", "metres"),
    [(52.5, 13.4, 150, 6000), (52.5, 13.4, 60, 600), (10.0, 180.0, 120, 5000), (89.99, 0.0, 60, 3000), (-33.0, 0.0, 1, 1)],
)
def test_zones_equal_brute_force(spark, lat, lon, n, metres):
    places = sorted(set(around(random.Random(n), lat, lon, n, metres)))
    frame = spark.createDataFrame(places, "latitude double, longitude double")
    found = zones.group_places(frame).collect()
    groups, expected = {}, {}
    for place, top in brute_force(places).items():
        expected.setdefault(top, set()).add(place)
    for r in found:
        groups.setdefault(r.zone, set()).add((r.latitude, r.longitude))
    assert len(found) == len(places)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_whole_history(spark, mid_dir):
    history = spark.read.parquet(f"{mid_dir}/traffic_history.parquet").collect()
    times = {}
    for r in history:
        if None not in (r.latitude, r.longitude, r.current_speed, r.free_flow_speed) and 10 * r.current_speed < 3 * r.free_flow_speed:
            times.setdefault((r.latitude, r.longitude), set()).add(r.recorded_at)
    tops = brute_force(sorted(times))
    sizes = {t: sum(x == t for x in tops.values()) for t in tops.values()}
    expected = sorted((*p, len(times[p]), *tops[p], sizes[tops[p]]) for p in times)
    assert sorted(tuple(r) for r in zones.congestion_zones(spark, mid_dir).collect()) == expected


def test_components_of_chains_and_loops(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 7)]
    nodes = spark.createDataFrame([(k,) for k in [*range(1, 61), 100, 101, 102, 200, 300]], "id long")
    found = dict(connected_components(nodes, spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 1 for k in range(1, 61)}, 200: 1, 100: 100, 101: 100, 102: 100, 300: 300}


def test_components_of_a_chain_in_any_order(spark):
    """The made-up chain takes several rounds, over which estimates of size must not multiply."""
    ids = random.Random(5).sample(range(10**6), 40)
    nodes = spark.createDataFrame([(k,) for k in ids], "id long")
    found = connected_components(nodes, spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    assert sorted(tuple(r) for r in found.collect()) == [(k, min(ids)) for k in sorted(ids)]
