"""Schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

ROADS = T.StructType([
    T.StructField("road_id", T.LongType()),
    T.StructField("road_name", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

WEATHER = T.StructType([
    T.StructField("weather_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("weather_conditions", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("recorded_date", T.DateType()),
])

TRAFFIC = T.StructType([
    T.StructField("traffic_id", T.StringType()),
    T.StructField("road_id", T.LongType()),
    T.StructField("road_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("current_speed", T.IntegerType()),
    T.StructField("free_flow_speed", T.IntegerType()),
    T.StructField("current_travel_time", T.IntegerType()),
    T.StructField("free_flow_travel_time", T.IntegerType()),
    T.StructField("road_closure", T.BooleanType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("mapurl", T.StringType()),
    T.StructField("traffic_condition", T.StringType()),
    T.StructField("weather_id", T.StringType()),
    T.StructField("recorded_date", T.DateType()),
])

LOGS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("ts_ns", T.LongType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("line", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("job", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("rejected_at", T.TimestampType()),
])

# Maximum stored length of a road name, in characters.
MAX_ROAD_NAME = 255


def columns(schema: T.StructType, drop: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in schema.fields if f.name not in drop]
