"""Broker records of the road and traffic topics.

Records have Kafka's row shape: ``topic, partition, offset, timestamp, key,
value`` with a binary UTF-8 JSON ``value``. The same functions serve files of
recorded records, ``spark.read.format("kafka")`` and ``readStream``.
A record is identified by (partition, offset); repeats are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from roadpulse.functions.json import is_json

RECORD_KEY = ("partition", "offset")

ROAD_OBJECT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
])
ROAD_FIELDS = tuple(f.name for f in ROAD_OBJECT.fields)

ROAD_TOPIC = "road-topic"
TRAFFIC_TOPIC = "traffic-topic"


def value_text(value="value"):
    """The record value as text; null if it is null or not UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per (partition, offset)."""
    return records.dropDuplicates(list(RECORD_KEY))


def decode_traffic_requests(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """(partition, offset, request_ts, road_id); road_id null when unreadable.

    road_id is read only from a JSON object whose ``road_id`` is a JSON integer;
    strings, fractions, arrays and malformed text give null.
    """
    src = distinct_records(records) if dedupe else records
    text = value_text("value")
    parsed = F.from_json(F.when(is_json(text), text), "road_id BIGINT")
    return src.select(
        "partition", "offset", F.col("timestamp").alias("request_ts"), parsed["road_id"].alias("road_id")
    )


def encode_traffic_requests(roads: DataFrame) -> DataFrame:
    """``{"road_id": n}`` per road, written exactly in that spelling."""
    return roads.select(
        "road_id",
        F.concat(F.lit('{"road_id": '), F.col("road_id").cast("string"), F.lit("}")).alias("value"),
    )


def _road_object_shape(text):
    """'array', 'object' or null (anything else) for a JSON value text."""
    t = F.ltrim(text)
    return (
        F.when(t.startswith("["), F.lit("array"))
        .when(t.startswith("{"), F.lit("object"))
    )


def decode_road_messages(records: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Road objects, one row per object, and the undecodable records.

    An array gives one row per object element (pos is its index), a lone
    object one row with pos 0. Null values, malformed JSON, plain text,
    non-object elements and objects with none of the road keys are rejected.
    An empty array yields nothing and is not a reject.
    """
    src = distinct_records(records) if dedupe else records
    text = value_text("value")
    shaped = src.select("partition", "offset", "timestamp", text.alias("text"), _road_object_shape(text).alias("shape"))
    # Elements are first read as raw JSON text, so a non-object element can be told apart.
    elems = F.when(
        F.col("shape") == "array", F.from_json(F.col("text"), T.ArrayType(T.StringType()))
    ).when(F.col("shape") == "object", F.array(F.col("text")))
    valid_json = is_json(F.col("text"))
    # A text that holds an object looks like one there, so the elements' JSON types are read as well.
    types = F.transform(F.try_parse_json("text").try_cast("array<variant>"), F.schema_of_variant)
    with_elems = shaped.select(
        "partition", "offset", "timestamp", "shape", F.when(valid_json, elems).alias("elems"), types.alias("types")
    )
    exploded = with_elems.select(
        "partition", "offset", "timestamp", F.posexplode_outer("elems").alias("pos", "elem"), "elems", "types"
    )
    is_text = F.coalesce(F.get("types", F.col("pos")) == "STRING", F.lit(False))
    exploded = exploded.withColumn("elem", F.when(~is_text, F.col("elem")))
    is_obj = F.ltrim(F.col("elem")).startswith("{")
    obj = F.from_json(F.col("elem"), ROAD_OBJECT)
    keys = F.json_object_keys(F.when(is_obj, F.col("elem")))
    has_road_key = F.exists(keys, lambda k: k.isin(*ROAD_FIELDS))
    decoded = exploded.select(
        "partition",
        "offset",
        "timestamp",
        F.col("pos").cast("int").alias("pos"),
        "elem",
        "elems",
        F.coalesce(is_obj & has_road_key, F.lit(False)).alias("good"),
        obj.alias("o"),
    )
    roads = decoded.filter("good").select(
        "partition", "offset", "timestamp", "pos", *[F.col(f"o.{c}").alias(c) for c in ROAD_FIELDS]
    )
    bad = decoded.filter(~F.col("good") & ~(F.col("elems").isNotNull() & (F.size("elems") == 0)))
    rejects = bad.select(
        "partition",
        "offset",
        "timestamp",
        "pos",
        F.when(F.col("elems").isNull(), F.lit("undecodable_value"))
        .when(~F.coalesce(F.ltrim(F.col("elem")).startswith("{"), F.lit(False)), F.lit("not_an_object"))
        .otherwise(F.lit("no_road_fields"))
        .alias("reason"),
    )
    return roads, rejects


def encode_road_messages(roads: DataFrame, group_key: str = "probe_id") -> DataFrame:
    """One JSON-array message per group, its road objects ordered by name."""
    packed = roads.groupBy(group_key).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in ROAD_FIELDS]))).alias("arr")
    )
    return packed.select(
        group_key,
        F.size("arr").cast("int").alias("road_count"),
        F.to_json("arr", {"ignoreNullFields": "false"}).alias("value"),
    )


def tail_messages(records: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` records by (timestamp, partition, offset), rank 1 the latest.

    A top-k: each task keeps only its n best rows before the single merge.
    """
    src = distinct_records(records)
    top = src.select(
        "partition", "offset", "timestamp", value_text("value").alias("value")
    ).orderBy(F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()).limit(n)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()))
        .cast("int")
        .alias("rank"),
        "partition",
        "offset",
        "timestamp",
        "value",
    )


def as_records(values: DataFrame, topic: str, value: str = "value") -> DataFrame:
    """Broker-shaped rows (topic, key, value) for text messages, ready for a sink."""
    return values.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(value), "UTF-8").alias("value"),
    )


def write_records(records: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append records to a file folder (``fmt`` parquet/json) or a broker (``fmt`` kafka, ``target`` unused)."""
    writer = records.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("append").format(fmt).save(target)
