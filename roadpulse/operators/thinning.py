"""Route thinning: keep a point once it is far enough from the last kept point.

The rule is sequential within a route (each decision depends on the previous
kept point), so a running sum or ``lag`` cannot express it. Each route is one
row holding its point array, and the walk is a SQL ``aggregate`` fold over that
array: it runs in the JVM, parallel across routes, with no Python and no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.geo import geodesic_m


def kept_points(points: Column, interval_m: Column) -> Column:
    """Kept points as an array of struct(point_idx, latitude, longitude).

    Point 0 is always kept when the array is non-empty; the last point is not
    forced. An empty or null array gives an empty array. The fold carries the
    kept points themselves, so the point array is read once per route.
    """
    indexed = F.transform(
        points,
        lambda p, i: F.struct(
            i.alias("point_idx"), p["latitude"].alias("latitude"), p["longitude"].alias("longitude")
        ),
    )
    first = F.get(indexed, 0)
    start = F.struct(first.alias("last"), F.array(first).alias("kept"))

    def step(acc: Column, p: Column) -> Column:
        last = acc["last"]
        far = geodesic_m(last["latitude"], last["longitude"], p["latitude"], p["longitude"]) >= interval_m
        return F.when(far, F.struct(p.alias("last"), F.array_append(acc["kept"], p).alias("kept"))).otherwise(acc)

    rest = F.slice(indexed, 2, F.greatest(F.size(indexed), F.lit(1)))
    walked = F.aggregate(rest, start, step)
    return F.when(F.size(points) > 0, walked["kept"]).otherwise(F.array().cast(
        "array<struct<point_idx:int,latitude:double,longitude:double>>"
    ))
