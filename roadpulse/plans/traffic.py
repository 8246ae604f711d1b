"""Traffic requests to observations.

Chain: broker records -> decoded requests -> road lookup -> route -> thinned
points -> flow per point and weather per request -> congestion class ->
observation rows with a per-point time.

Scale notes: requests are keyed by (partition, offset), so the hot road's many
requests spread over many keys. The only join on ``road_id`` is the road
lookup at request granularity, before points are exploded; adaptive execution
broadcasts the catalogue when its measured size allows and splits skewed
partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.plans.readings import (
    CLASS_FRAGMENT,
    FLOW_CHOSEN_FRAGMENT,
    FLOW_FIELDS,
    WEATHER_CHOSEN_FRAGMENT,
    WEATHER_FIELDS,
    congestion,
    flow_replies,
    weather_readings,
)
from roadpulse.plans.routes import KEPT_POINTS_SQL, thin_route_frame
from roadpulse.sources.messages import decode_traffic_requests, encode_traffic_requests
from roadpulse.sources.tables import read_table

ROAD_FIELDS = ("road_name", "start_lat", "start_lon", "end_lat", "end_lon")
MAP_URL_PREFIX = "https://www.google.com/maps?q="

OBSERVATION_COLUMNS = (
    "road_id",
    "road_name",
    "latitude",
    "longitude",
    *FLOW_FIELDS[:4],
    "road_closure",
    "recorded_at",
    "mapurl",
    "traffic_condition",
    *WEATHER_FIELDS,
)


def plain_number(x: Column) -> Column:
    """Decimal text of a double without exponent notation (0.0001, not 1.0E-4)."""
    as_text = x.cast("string")
    exact = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    return F.when(F.lower(as_text).contains("e"), exact).otherwise(as_text)


def split_requests(requests: DataFrame, roads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded requests joined to their road, and the rejects with a reason.

    One left join serves both: a request whose road matched goes on, any other
    is set aside as 'no_road_id' or 'unknown_road'.
    """
    road_cols = roads.select("road_id", *ROAD_FIELDS, F.lit(True).alias("_known"))
    joined = requests.join(road_cols, "road_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    matched = joined.filter(known).select("partition", "offset", "request_ts", "road_id", *ROAD_FIELDS)
    rejects = joined.filter(~known).select(
        "partition",
        "offset",
        "request_ts",
        "road_id",
        F.when(F.col("road_id").isNull(), F.lit("no_road_id")).otherwise(F.lit("unknown_road")).alias("reason"),
    )
    return matched, rejects


def kept_points_with_flow(route_responses: DataFrame, flow_responses: DataFrame) -> DataFrame:
    """Every kept route point with its chosen flow reply (``ok`` and ``seg`` null when none)."""
    kept = thin_route_frame(route_responses)
    flow = flow_replies(flow_responses).select(
        "req_partition", "req_offset", F.col("point_pos").alias("point_idx"), "ok", "seg"
    )
    return kept.join(flow, ["req_partition", "req_offset", "point_idx"], "left")


def observations_frame(
    requests: DataFrame,
    route_responses: DataFrame,
    weather_responses: DataFrame,
    flow_responses: DataFrame,
    points: DataFrame | None = None,
) -> DataFrame:
    """One observation per kept route point with a classified flow reading.

    ``requests`` are road-matched requests (see ``split_requests``). For equal
    (road_id, recorded_at) the request with the lowest (partition, offset) wins.
    ``points`` may pass in ``kept_points_with_flow`` computed once for reuse.
    """
    if points is None:
        points = kept_points_with_flow(route_responses, flow_responses)
    points = points.filter(F.coalesce(F.col("ok"), F.lit(False))).drop("ok")
    weather = weather_readings(weather_responses).drop("ok")
    req = requests.select(
        F.col("partition").alias("req_partition"),
        F.col("offset").alias("req_offset"),
        "request_ts",
        "road_id",
        "road_name",
    )
    rows = points.join(req, ["req_partition", "req_offset"], "inner").join(
        weather, ["req_partition", "req_offset"], "left"
    )
    cond = congestion(F.col("seg.current_speed"), F.col("seg.free_flow_speed"))
    obs = rows.select(
        "req_partition",
        "req_offset",
        "road_id",
        "road_name",
        F.round("latitude", 6).alias("latitude"),
        F.round("longitude", 6).alias("longitude"),
        *[F.col(f"seg.{c}").alias(c) for c in FLOW_FIELDS[:4]],
        F.coalesce(F.col("seg.road_closure"), F.lit(False)).alias("road_closure"),
        F.timestamp_micros(F.unix_micros("request_ts") + F.col("kept_idx")).alias("recorded_at"),
        F.concat(
            F.lit(MAP_URL_PREFIX), plain_number(F.col("latitude")), F.lit(","), plain_number(F.col("longitude"))
        ).alias("mapurl"),
        cond.alias("traffic_condition"),
        *WEATHER_FIELDS,
    ).filter(F.col("traffic_condition").isNotNull())
    first = obs.groupBy("road_id", "recorded_at").agg(
        F.min(
            F.struct(
                "req_partition",
                "req_offset",
                *[c for c in OBSERVATION_COLUMNS if c not in ("road_id", "recorded_at")],
            )
        ).alias("o")
    )
    return first.select(*[F.col(c) if c in ("road_id", "recorded_at") else F.col(f"o.{c}") for c in OBSERVATION_COLUMNS])


def observations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = decode_traffic_requests(read_table(spark, tables_dir, "traffic_requests"))
    matched, _ = split_requests(requests, read_table(spark, tables_dir, "roads"))
    return observations_frame(
        matched,
        read_table(spark, tables_dir, "route_responses"),
        read_table(spark, tables_dir, "weather_responses"),
        read_table(spark, tables_dir, "flow_responses"),
    )


def congestion_by_road_frame(observations: DataFrame, roads: DataFrame) -> DataFrame:
    """Sample points per road and congestion class.

    Aggregated on (road_id, class) with partial aggregation before the shuffle,
    so the hot road costs one partial row per task, and joined to names after.
    """
    counts = observations.groupBy("road_id", "traffic_condition").agg(F.count(F.lit(1)).alias("point_count"))
    return counts.join(roads.select("road_id", "road_name"), "road_id", "inner").select(
        "road_id", "road_name", "traffic_condition", "point_count"
    )


def speed_profile_frame(observations: DataFrame) -> DataFrame:
    """Per road and UTC hour of day: observations, mean current and free-flow speed, share below free flow."""
    hour = F.hour("recorded_at").alias("hour_of_day")
    return observations.groupBy("road_id", hour).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("current_speed").alias("avg_current_speed"),
        F.avg("free_flow_speed").alias("avg_free_flow_speed"),
        F.avg(F.when(F.col("traffic_condition") != F.lit("Free Flow"), 1.0).otherwise(0.0)).alias("congested_share"),
    )


def weather_congestion_frame(observations: DataFrame) -> DataFrame:
    """Observations per weather condition (null when the weather call failed) and congestion class."""
    return observations.groupBy("weather_conditions", "traffic_condition").agg(
        F.count(F.lit(1)).alias("observations")
    )


def road_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly speed profile of every road: the daily pattern behind congestion."""
    return speed_profile_frame(observations_from_tables(spark, tables_dir))


def weather_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How congestion classes spread over weather conditions."""
    return weather_congestion_frame(observations_from_tables(spark, tables_dir))


def traffic_requests_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with their record time and road id (null when unreadable)."""
    return decode_traffic_requests(read_table(spark, tables_dir, "traffic_requests"))


def traffic_requests_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One request message per catalogued road."""
    return encode_traffic_requests(read_table(spark, tables_dir, "roads"))


def request_road_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with their road's name and endpoints; bad ids are rejected."""
    requests = decode_traffic_requests(read_table(spark, tables_dir, "traffic_requests"))
    matched, _ = split_requests(requests, read_table(spark, tables_dir, "roads"))
    return matched


def request_road_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with a missing or unknown road id, with the reason."""
    requests = decode_traffic_requests(read_table(spark, tables_dir, "traffic_requests"))
    _, rejects = split_requests(requests, read_table(spark, tables_dir, "roads"))
    return rejects


def traffic_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation per kept route point: road, flow, class, weather, time."""
    return observations_from_tables(spark, tables_dir)


def congestion_by_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How congested each road is: observed sample points per congestion class."""
    return congestion_by_road_frame(
        observations_from_tables(spark, tables_dir), read_table(spark, tables_dir, "roads")
    )


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

_REQUESTS = """
records AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, value FROM traffic_requests
),
texts AS (
    SELECT partition, "offset", timestamp AS request_ts,
           CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v FROM records
),
requests AS (
    SELECT partition, "offset", request_ts,
           CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.road_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(v, '$.road_id') AS BIGINT) END AS road_id
    FROM texts
),
matched AS (
    SELECT q.partition, q."offset", q.request_ts, q.road_id, r.road_name, r.start_lat, r.start_lon, r.end_lat, r.end_lon
    FROM requests q JOIN roads r ON r.road_id = q.road_id
)"""

OBSERVATIONS_SQL = "WITH RECURSIVE " + _REQUESTS + "," + KEPT_POINTS_SQL + "," + FLOW_CHOSEN_FRAGMENT + "," + WEATHER_CHOSEN_FRAGMENT + """,
obs_all AS (
    SELECT m.partition, m."offset", m.road_id, m.road_name,
           round(k.latitude, 6) AS latitude, round(k.longitude, 6) AS longitude,
           f.current_speed, f.free_flow_speed, f.current_travel_time, f.free_flow_travel_time, f.road_closure,
           m.request_ts + to_microseconds(k.kept_idx) AS recorded_at,
           'https://www.google.com/maps?q=' || CAST(k.latitude AS VARCHAR) || ',' || CAST(k.longitude AS VARCHAR) AS mapurl,
           """ + CLASS_FRAGMENT + """ AS traffic_condition,
           w.weather_conditions, w.temperature, w.humidity
    FROM kept k
    JOIN flow f ON f.req_partition = k.req_partition AND f.req_offset = k.req_offset AND f.point_pos = k.point_idx AND f.ok
    JOIN matched m ON m.partition = k.req_partition AND m."offset" = k.req_offset
    LEFT JOIN weather w ON w.req_partition = k.req_partition AND w.req_offset = k.req_offset
),
observations AS (
    SELECT * EXCLUDE (rn, partition, "offset") FROM (
        SELECT *, row_number() OVER (PARTITION BY road_id, recorded_at ORDER BY partition, "offset") AS rn
        FROM obs_all WHERE traffic_condition IS NOT NULL
    ) WHERE rn = 1
)"""

TRAFFIC_REQUESTS_DECODE_SQL = "WITH " + _REQUESTS + """
SELECT partition, "offset", request_ts, road_id FROM requests"""

TRAFFIC_REQUESTS_ENCODE_SQL = """
SELECT road_id, '{"road_id": ' || CAST(road_id AS VARCHAR) || '}' AS value FROM roads"""

REQUEST_ROAD_LOOKUP_SQL = "WITH " + _REQUESTS + """
SELECT * FROM matched"""

REQUEST_ROAD_REJECTS_SQL = "WITH " + _REQUESTS + """
SELECT q.partition, q."offset", q.request_ts, q.road_id,
       CASE WHEN q.road_id IS NULL THEN 'no_road_id' ELSE 'unknown_road' END AS reason
FROM requests q LEFT JOIN roads r ON r.road_id = q.road_id
WHERE r.road_id IS NULL"""

TRAFFIC_OBSERVATIONS_SQL = OBSERVATIONS_SQL + """
SELECT * FROM observations"""

ROAD_SPEED_PROFILE_SQL = OBSERVATIONS_SQL + """
SELECT road_id, CAST(hour(timezone('UTC', recorded_at)) AS INTEGER) AS hour_of_day, count(*) AS observations,
       avg(current_speed) AS avg_current_speed, avg(free_flow_speed) AS avg_free_flow_speed,
       avg(CASE WHEN traffic_condition <> 'Free Flow' THEN 1.0 ELSE 0.0 END) AS congested_share
FROM observations GROUP BY road_id, hour(timezone('UTC', recorded_at))"""

WEATHER_CONGESTION_SQL = OBSERVATIONS_SQL + """
SELECT weather_conditions, traffic_condition, count(*) AS observations
FROM observations GROUP BY weather_conditions, traffic_condition"""

CONGESTION_BY_ROAD_SQL = OBSERVATIONS_SQL + """
SELECT o.road_id, r.road_name, o.traffic_condition, count(*) AS point_count
FROM observations o JOIN roads r ON r.road_id = o.road_id
GROUP BY o.road_id, r.road_name, o.traffic_condition"""
