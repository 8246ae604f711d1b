"""Routes of traffic requests: points, spacing, hop distances, thinning, jitter.

A request's route is its earliest successful routing reply; the points of the
first leg of the first route are the candidate sample points. All steps keep
one route per row until the final ``inline``, so work is parallel across
requests and needs a single shuffle (choosing the reply).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.geo import exact_geodesic_m, sampling_interval_m
from roadpulse.functions.replies import choose_reply, parse_route
from roadpulse.operators.thinning import kept_points
from roadpulse.sources.tables import read_table

REQUEST_KEY = ("req_partition", "req_offset")

# Largest query-point offset in degrees for dodging cached flow replies.
JITTER_DEG = 0.0005


def chosen_routes(route_responses: DataFrame) -> DataFrame:
    """One row per request with a usable route: (key, length_m, points, interval_m).

    The chosen reply is the earliest status-200 one; a request whose chosen body
    has no routes, legs or points drops out, as does one without any success.
    """
    chosen = choose_reply(route_responses, REQUEST_KEY).filter("ok")
    parsed = chosen.select(*REQUEST_KEY, parse_route(F.col("body")).alias("r"))
    return parsed.select(
        *REQUEST_KEY,
        F.col("r.length_m").alias("length_m"),
        F.col("r.points").alias("points"),
        sampling_interval_m(F.col("r.length_m")).alias("interval_m"),
    ).filter(F.size("points") > 0)


def route_parse_frame(route_responses: DataFrame) -> DataFrame:
    routes = chosen_routes(route_responses)
    numbered = F.transform(
        "points",
        lambda p, i: F.struct(
            i.alias("point_idx"), p["latitude"].alias("latitude"), p["longitude"].alias("longitude")
        ),
    )
    return routes.select(*REQUEST_KEY, F.inline(numbered), "length_m")


def sampling_interval_frame(route_responses: DataFrame) -> DataFrame:
    return chosen_routes(route_responses).select(*REQUEST_KEY, "length_m", "interval_m")


def route_hop_frame(route_responses: DataFrame) -> DataFrame:
    """Distance in metres between consecutive points, computed within each row."""
    routes = chosen_routes(route_responses)
    hops = F.transform(
        F.slice("points", 2, F.greatest(F.size("points"), F.lit(1))),
        lambda p, i: F.struct(
            (i + 1).alias("point_idx"),
            exact_geodesic_m(
                F.get(F.col("points"), i)["latitude"],
                F.get(F.col("points"), i)["longitude"],
                p["latitude"],
                p["longitude"],
            ).alias("hop_m"),
        ),
    )
    return routes.select(*REQUEST_KEY, F.inline(hops)).select(
        *REQUEST_KEY, F.col("point_idx").cast("int").alias("point_idx"), "hop_m"
    )


def thinned_routes(route_responses: DataFrame) -> DataFrame:
    """Per request: kept points as an array of (point_idx, latitude, longitude)."""
    routes = chosen_routes(route_responses)
    return routes.select(
        *REQUEST_KEY, "interval_m", kept_points(F.col("points"), F.col("interval_m")).alias("kept")
    )


def thin_route_frame(route_responses: DataFrame) -> DataFrame:
    thinned = thinned_routes(route_responses)
    # One inline over one transform: the fold's result is read once, not once per field.
    numbered = F.transform(
        "kept",
        lambda k, i: F.struct(
            i.alias("kept_idx"),
            k["point_idx"].alias("point_idx"),
            k["latitude"].alias("latitude"),
            k["longitude"].alias("longitude"),
        ),
    )
    return thinned.select(*REQUEST_KEY, F.inline(numbered))


def jitter(req_partition, req_offset, point_idx, salt: str):
    """Repeatable offset in [-JITTER_DEG, JITTER_DEG] from a hash of the point key."""
    h = F.xxhash64(F.lit(salt), req_partition, req_offset, point_idx)
    unit = F.pmod(h, F.lit(2_000_001)).cast("double") / F.lit(1_000_000.0) - F.lit(1.0)
    return unit * F.lit(JITTER_DEG)


def jitter_frame(route_responses: DataFrame) -> DataFrame:
    pts = route_parse_frame(route_responses)
    a = jitter(F.col("req_partition"), F.col("req_offset"), F.col("point_idx"), "lat")
    b = jitter(F.col("req_partition"), F.col("req_offset"), F.col("point_idx"), "lon")
    lon = F.col("longitude") + b
    return pts.select(
        *REQUEST_KEY,
        "point_idx",
        "latitude",
        "longitude",
        (F.col("latitude") + a).alias("query_lat"),
        (F.pmod(lon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)).alias("query_lon"),
    )


def route_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered points and leg length of each request's route."""
    return route_parse_frame(read_table(spark, tables_dir, "route_responses"))


def sampling_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample spacing of each usable route."""
    return sampling_interval_frame(read_table(spark, tables_dir, "route_responses"))


def route_hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ellipsoidal distance between consecutive points of every route."""
    return route_hop_frame(read_table(spark, tables_dir, "route_responses"))


def thin_route_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route points kept at the sampling interval from the last kept point."""
    return thin_route_frame(read_table(spark, tables_dir, "route_responses"))


def jitter_probe_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow query coordinates offset by a small repeatable amount per point."""
    return jitter_frame(read_table(spark, tables_dir, "route_responses"))


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

# Per request: the earliest status-200 route reply's first leg, with its points and spacing.
CHOSEN_ROUTE_SQL = """
ranked AS (
    SELECT req_partition, req_offset, status, body,
           row_number() OVER (
               PARTITION BY req_partition, req_offset
               ORDER BY (coalesce(status = 200, false)) DESC,
                        CASE WHEN coalesce(status = 200, false) THEN fetched_at END ASC,
                        CASE WHEN NOT coalesce(status = 200, false) THEN fetched_at END DESC,
                        body ASC NULLS LAST) AS rn
    FROM route_responses
),
chosen AS (
    SELECT req_partition, req_offset,
           json_extract(body, '$.routes[0].legs[0]') AS leg
    FROM ranked WHERE rn = 1 AND coalesce(status = 200, false)
),
legs AS (
    SELECT req_partition, req_offset,
           coalesce(TRY_CAST(json_extract_string(leg, '$.summary.lengthInMeters') AS BIGINT), 0) AS length_m,
           CAST(json_extract(leg, '$.points') AS STRUCT(latitude DOUBLE, longitude DOUBLE)[]) AS pts
    FROM chosen
),
routes AS (
    SELECT *, greatest(250.0, least(length_m / 10.0, 2000.0)) AS interval_m
    FROM legs WHERE len(pts) > 0
),
points AS (
    SELECT req_partition, req_offset, length_m, interval_m,
           CAST(unnest(range(len(pts))) AS INTEGER) AS point_idx,
           unnest(pts) AS p
    FROM routes
),
route_points AS (
    SELECT req_partition, req_offset, length_m, interval_m, point_idx,
           p.latitude AS latitude, p.longitude AS longitude
    FROM points
)"""

# WGS-84 mid-latitude distance between (a_lat, a_lon) and (b_lat, b_lon), in metres.
GEODESIC_SQL = """sqrt(pow(
    (6378137.0 * (1 - 0.0066943799901413165)
        / pow(1 - 0.0066943799901413165 * pow(sin(radians(({a_lat} + {b_lat}) / 2)), 2), 1.5))
        * radians({b_lat} - {a_lat}), 2) + pow(
    (6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(({a_lat} + {b_lat}) / 2)), 2)))
        * cos(radians(({a_lat} + {b_lat}) / 2))
        * radians((({b_lon} - {a_lon} + 180.0) - 360.0 * floor(({b_lon} - {a_lon} + 180.0) / 360.0)) - 180.0), 2))"""

# The sequential walk: keep point 0, then each point far enough from the last kept one.
KEPT_POINTS_SQL = CHOSEN_ROUTE_SQL + """,
walk AS (
    SELECT req_partition, req_offset, point_idx, interval_m,
           latitude AS last_lat, longitude AS last_lon, latitude, longitude, true AS kept
    FROM route_points WHERE point_idx = 0
    UNION ALL
    SELECT w.req_partition, w.req_offset, p.point_idx, w.interval_m,
           CASE WHEN d.m >= w.interval_m THEN p.latitude ELSE w.last_lat END,
           CASE WHEN d.m >= w.interval_m THEN p.longitude ELSE w.last_lon END,
           p.latitude, p.longitude, d.m >= w.interval_m
    FROM walk w
    JOIN route_points p
      ON p.req_partition = w.req_partition AND p.req_offset = w.req_offset AND p.point_idx = w.point_idx + 1,
    LATERAL (SELECT """ + GEODESIC_SQL.format(a_lat="w.last_lat", a_lon="w.last_lon", b_lat="p.latitude", b_lon="p.longitude") + """ AS m) d
),
kept AS (
    SELECT req_partition, req_offset,
           CAST(row_number() OVER (PARTITION BY req_partition, req_offset ORDER BY point_idx) - 1 AS INTEGER) AS kept_idx,
           point_idx, latitude, longitude
    FROM walk WHERE kept
)"""

ROUTE_PARSE_SQL = "WITH " + CHOSEN_ROUTE_SQL + """
SELECT req_partition, req_offset, point_idx, latitude, longitude, length_m FROM route_points"""

SAMPLING_INTERVAL_SQL = "WITH " + CHOSEN_ROUTE_SQL + """
SELECT req_partition, req_offset, length_m, interval_m FROM routes"""

ROUTE_HOP_DISTANCES_SQL = "WITH " + CHOSEN_ROUTE_SQL + """
SELECT b.req_partition, b.req_offset, b.point_idx,
       """ + GEODESIC_SQL.format(a_lat="a.latitude", a_lon="a.longitude", b_lat="b.latitude", b_lon="b.longitude") + """ AS hop_m
FROM route_points b
JOIN route_points a ON a.req_partition = b.req_partition AND a.req_offset = b.req_offset AND a.point_idx = b.point_idx - 1"""

THIN_ROUTE_POINTS_SQL = "WITH RECURSIVE " + KEPT_POINTS_SQL + """
SELECT req_partition, req_offset, kept_idx, point_idx, latitude, longitude FROM kept"""
