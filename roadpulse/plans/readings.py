"""Flow and weather readings: the reply each request or point used, parsed.

* Flow is looked up per kept route point; a failed call drops that point only.
* Weather is looked up once per request, at its first point, and copied to
  every kept point of the request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.replies import choose_reply, parse_flow, parse_weather
from roadpulse.plans.routes import KEPT_POINTS_SQL, REQUEST_KEY, thin_route_frame
from roadpulse.sources.tables import read_table

POINT_KEY = (*REQUEST_KEY, "point_pos")

FLOW_FIELDS = (
    "current_speed",
    "free_flow_speed",
    "current_travel_time",
    "free_flow_travel_time",
    "road_closure",
)
WEATHER_FIELDS = ("weather_conditions", "temperature", "humidity")

FREE_FLOW = "Free Flow"
MODERATE = "Moderate"
HEAVY = "Heavy"
SEVERE = "Severe"


def congestion(current, free_flow) -> Column:
    """Congestion class of current speed c against free-flow speed f.

    First match wins: c >= f Free Flow; c >= 0.5 f Moderate; c >= 0.3 f Heavy;
    else Severe. Compared in exact integer arithmetic (2c >= f, 10c >= 3f), so
    f = 0 needs no division. A missing speed gives null.
    """
    c = (F.col(current) if isinstance(current, str) else current).cast("bigint")
    f = (F.col(free_flow) if isinstance(free_flow, str) else free_flow).cast("bigint")
    return (
        F.when(c.isNull() | f.isNull(), F.lit(None).cast("string"))
        .when(c >= f, F.lit(FREE_FLOW))
        .when(c * 2 >= f, F.lit(MODERATE))
        .when(c * 10 >= f * 3, F.lit(HEAVY))
        .otherwise(F.lit(SEVERE))
    )


def flow_replies(flow_responses: DataFrame) -> DataFrame:
    """Per point: the chosen flow reply, its ``ok`` flag and the parsed segment."""
    chosen = choose_reply(flow_responses, POINT_KEY)
    return chosen.select(*POINT_KEY, "ok", "status", parse_flow(F.col("body")).alias("seg"))


def flow_readings(flow_responses: DataFrame) -> DataFrame:
    """Points with a successful reply carrying ``flowSegmentData``."""
    return flow_replies(flow_responses).filter(F.col("ok") & F.col("seg").isNotNull()).select(
        *POINT_KEY, *[F.col(f"seg.{c}").alias(c) for c in FLOW_FIELDS]
    )


def flow_rejects(flow_responses: DataFrame) -> DataFrame:
    """Points without a usable flow reply, with the reason."""
    replies = flow_replies(flow_responses)
    return replies.filter(~F.col("ok") | F.col("seg").isNull()).select(
        *POINT_KEY,
        "status",
        F.when(~F.col("ok"), F.lit("no_successful_reply"))
        .otherwise(F.lit("no_flow_segment"))
        .alias("reason"),
    )


def classified_flow(flow_responses: DataFrame) -> DataFrame:
    replies = flow_replies(flow_responses).filter("ok")
    return replies.select(
        *POINT_KEY,
        F.col("seg.current_speed").alias("current_speed"),
        F.col("seg.free_flow_speed").alias("free_flow_speed"),
    ).withColumn("traffic_condition", congestion("current_speed", "free_flow_speed"))


def unclassified_points(flow_responses: DataFrame) -> DataFrame:
    """Successful flow points missing a speed: rejected from classification."""
    return classified_flow(flow_responses).filter(F.col("traffic_condition").isNull()).withColumn(
        "reason", F.lit("missing_speed")
    )


def congestion_class_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow points that have no congestion class because a speed is missing."""
    return unclassified_points(read_table(spark, tables_dir, "flow_responses"))


def weather_readings(weather_responses: DataFrame) -> DataFrame:
    """Per request: the first status-200 attempt's reading, or nulls if none."""
    order = [F.col("attempt").cast("bigint"), F.unix_micros(F.col("fetched_at"))]
    chosen = choose_reply(weather_responses, REQUEST_KEY, order=order, fail_order=[F.col("attempt").cast("bigint")])
    w = parse_weather(F.col("body"))
    return chosen.select(
        *REQUEST_KEY,
        "ok",
        *[F.when(F.col("ok"), w[c]).alias(c) for c in WEATHER_FIELDS],
    )


def api_lookup_frame(route: DataFrame, weather: DataFrame, flow: DataFrame) -> DataFrame:
    """The reply each request, or each route point for flow, actually used."""
    cols = ["ok", "status", "body", "fetched_at"]
    r = choose_reply(route, REQUEST_KEY).select(
        F.lit("route").alias("service"), *REQUEST_KEY, F.lit(None).cast("int").alias("point_pos"), *cols
    )
    w = choose_reply(
        weather,
        REQUEST_KEY,
        order=[F.unix_micros(F.col("fetched_at")), F.col("attempt").cast("bigint")],
        fail_order=[F.col("attempt").cast("bigint")],
    ).select(F.lit("weather").alias("service"), *REQUEST_KEY, F.lit(None).cast("int").alias("point_pos"), *cols)
    f = choose_reply(flow, POINT_KEY).select(F.lit("flow").alias("service"), *POINT_KEY, *cols)
    return r.unionByName(w).unionByName(f)


def point_flow_frame(route_responses: DataFrame, flow_responses: DataFrame) -> DataFrame:
    kept = thin_route_frame(route_responses)
    replies = flow_replies(flow_responses).filter("ok")
    joined = kept.join(
        replies,
        (kept.req_partition == replies.req_partition)
        & (kept.req_offset == replies.req_offset)
        & (kept.point_idx == replies.point_pos),
        "inner",
    )
    return joined.select(
        kept.req_partition,
        kept.req_offset,
        "kept_idx",
        "point_idx",
        "latitude",
        "longitude",
        *[
            (F.coalesce(F.col(f"seg.{c}"), F.lit(False)) if c == "road_closure" else F.col(f"seg.{c}")).alias(c)
            for c in FLOW_FIELDS
        ],
    )


def route_weather_frame(route_responses: DataFrame, weather_responses: DataFrame) -> DataFrame:
    kept = thin_route_frame(route_responses)
    weather = weather_readings(weather_responses).drop("ok")
    return kept.join(weather, list(REQUEST_KEY), "left").select(
        *REQUEST_KEY, "kept_idx", "latitude", "longitude", *WEATHER_FIELDS
    )


def api_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded reply each request or route point used, for all three services."""
    return api_lookup_frame(
        read_table(spark, tables_dir, "route_responses"),
        read_table(spark, tables_dir, "weather_responses"),
        read_table(spark, tables_dir, "flow_responses"),
    )


def flow_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeds, travel times and closure of each point's successful flow reply."""
    return flow_readings(read_table(spark, tables_dir, "flow_responses"))


def congestion_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion class of each successful flow reading."""
    return classified_flow(read_table(spark, tables_dir, "flow_responses"))


def weather_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition, temperature and humidity of each request's first successful weather reply."""
    return weather_readings(read_table(spark, tables_dir, "weather_responses"))


def point_flow_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept route point with the flow reading fetched for it."""
    return point_flow_frame(
        read_table(spark, tables_dir, "route_responses"),
        read_table(spark, tables_dir, "flow_responses"),
    )


def route_weather_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept route point with its request's weather reading."""
    return route_weather_frame(
        read_table(spark, tables_dir, "route_responses"),
        read_table(spark, tables_dir, "weather_responses"),
    )


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

_OK = "coalesce(status = 200, false)"

# The reply a service call used: earliest success, else latest call; then attempt, then body.
_CHOOSE = """row_number() OVER (
        PARTITION BY {keys}
        ORDER BY """ + _OK + """ DESC,
                 CASE WHEN """ + _OK + """ THEN {first} END ASC, CASE WHEN """ + _OK + """ THEN {second} END ASC,
                 CASE WHEN NOT """ + _OK + """ THEN fetched_at END DESC, {tie} ASC,
                 body ASC NULLS LAST)"""

_FLOW_FIELDS = """
    CASE WHEN json_valid(body) AND json_type(body, '$.flowSegmentData') = 'OBJECT'
         THEN json_extract(body, '$.flowSegmentData') END AS seg"""

_FLOW_CHOSEN = """
flow_ranked AS (
    SELECT *, """ + _CHOOSE.format(keys="req_partition, req_offset, point_pos", first="fetched_at", second="0", tie="0") + """ AS rn
    FROM flow_responses
),
flow_chosen AS (
    SELECT req_partition, req_offset, point_pos, """ + _OK + """ AS ok, status, """ + _FLOW_FIELDS + """
    FROM flow_ranked WHERE rn = 1
),
flow AS (
    SELECT req_partition, req_offset, point_pos, ok, status, seg,
           TRY_CAST(json_extract_string(seg, '$.currentSpeed') AS INTEGER) AS current_speed,
           TRY_CAST(json_extract_string(seg, '$.freeFlowSpeed') AS INTEGER) AS free_flow_speed,
           TRY_CAST(json_extract_string(seg, '$.currentTravelTime') AS INTEGER) AS current_travel_time,
           TRY_CAST(json_extract_string(seg, '$.freeFlowTravelTime') AS INTEGER) AS free_flow_travel_time,
           coalesce(TRY_CAST(json_extract_string(seg, '$.roadClosure') AS BOOLEAN), false) AS road_closure
    FROM flow_chosen
)"""

_CLASS = """CASE WHEN current_speed IS NULL OR free_flow_speed IS NULL THEN NULL
         WHEN current_speed >= free_flow_speed THEN 'Free Flow'
         WHEN 2 * current_speed >= free_flow_speed THEN 'Moderate'
         WHEN 10 * current_speed >= 3 * free_flow_speed THEN 'Heavy'
         ELSE 'Severe' END"""

_WEATHER_CHOSEN = """
weather_ranked AS (
    SELECT *, """ + _CHOOSE.format(keys="req_partition, req_offset", first="attempt", second="fetched_at", tie="attempt") + """ AS rn
    FROM weather_responses
),
weather AS (
    SELECT req_partition, req_offset, """ + _OK + """ AS ok,
           CASE WHEN """ + _OK + """ THEN coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.current.condition.text') END, 'Unknown') END AS weather_conditions,
           CASE WHEN """ + _OK + """ THEN coalesce(CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.current.temp_c') AS DOUBLE) END, 0.0) END AS temperature,
           CASE WHEN """ + _OK + """ THEN coalesce(CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.current.humidity') AS DOUBLE) END, 0.0) END AS humidity
    FROM weather_ranked WHERE rn = 1
)"""

API_LOOKUP_SQL = """
WITH r AS (
    SELECT 'route' AS service, req_partition, req_offset, CAST(NULL AS INTEGER) AS point_pos, status, body, fetched_at,
           """ + _CHOOSE.format(keys="req_partition, req_offset", first="fetched_at", second="0", tie="0") + """ AS rn
    FROM route_responses
), w AS (
    SELECT 'weather', req_partition, req_offset, CAST(NULL AS INTEGER), status, body, fetched_at,
           """ + _CHOOSE.format(keys="req_partition, req_offset", first="fetched_at", second="attempt", tie="attempt") + """
    FROM weather_responses
), f AS (
    SELECT 'flow', req_partition, req_offset, point_pos, status, body, fetched_at,
           """ + _CHOOSE.format(keys="req_partition, req_offset, point_pos", first="fetched_at", second="0", tie="0") + """
    FROM flow_responses
), u AS (SELECT * FROM r UNION ALL SELECT * FROM w UNION ALL SELECT * FROM f)
SELECT service, req_partition, req_offset, point_pos, """ + _OK + """ AS ok, status, body, fetched_at
FROM u WHERE rn = 1"""

FLOW_PARSE_SQL = "WITH " + _FLOW_CHOSEN + """
SELECT req_partition, req_offset, point_pos, current_speed, free_flow_speed, current_travel_time,
       free_flow_travel_time, road_closure
FROM flow WHERE ok AND seg IS NOT NULL"""

CONGESTION_CLASS_SQL = "WITH " + _FLOW_CHOSEN + """
SELECT req_partition, req_offset, point_pos, current_speed, free_flow_speed, """ + _CLASS + """ AS traffic_condition
FROM flow WHERE ok"""

WEATHER_PARSE_SQL = "WITH " + _WEATHER_CHOSEN + """
SELECT req_partition, req_offset, ok, weather_conditions, temperature, humidity FROM weather"""

# Fragments shared with the traffic chain's reference SQL.
FLOW_CHOSEN_FRAGMENT = _FLOW_CHOSEN
WEATHER_CHOSEN_FRAGMENT = _WEATHER_CHOSEN
CLASS_FRAGMENT = _CLASS

POINT_FLOW_JOIN_SQL = "WITH RECURSIVE " + KEPT_POINTS_SQL + "," + _FLOW_CHOSEN + """
SELECT k.req_partition, k.req_offset, k.kept_idx, k.point_idx, k.latitude, k.longitude,
       f.current_speed, f.free_flow_speed, f.current_travel_time, f.free_flow_travel_time, f.road_closure
FROM kept k JOIN flow f
  ON f.req_partition = k.req_partition AND f.req_offset = k.req_offset AND f.point_pos = k.point_idx
WHERE f.ok"""

ROUTE_WEATHER_JOIN_SQL = "WITH RECURSIVE " + KEPT_POINTS_SQL + "," + _WEATHER_CHOSEN + """
SELECT k.req_partition, k.req_offset, k.kept_idx, k.latitude, k.longitude,
       w.weather_conditions, w.temperature, w.humidity
FROM kept k LEFT JOIN weather w ON w.req_partition = k.req_partition AND w.req_offset = k.req_offset"""


def flow_point_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow points whose chosen reply failed or lacks flowSegmentData, with the reason."""
    return flow_rejects(read_table(spark, tables_dir, "flow_responses"))


FLOW_POINT_REJECTS_SQL = "WITH " + _FLOW_CHOSEN + """
SELECT req_partition, req_offset, point_pos, status,
       CASE WHEN NOT ok THEN 'no_successful_reply' ELSE 'no_flow_segment' END AS reason
FROM flow WHERE NOT ok OR seg IS NULL"""
