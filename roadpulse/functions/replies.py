"""Recorded service replies: choosing the reply a request used, and parsing it.

Routing, flow and weather services are recorded as one row per call with
``status`` and a JSON ``body``. A request uses its earliest successful reply;
a later success never replaces an earlier one. Parsing goes through
``from_json`` with declared schemas; numeric leaves are read as text and
converted with ``try_cast`` so a stray string such as ``"Unknown"`` becomes a
null instead of failing the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.json import json_only

OK_STATUS = 200

_POINT = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
])
_LEG = T.StructType([
    T.StructField("summary", T.StructType([T.StructField("lengthInMeters", T.StringType())])),
    T.StructField("points", T.ArrayType(_POINT)),
])
ROUTE_BODY = T.StructType([
    T.StructField("routes", T.ArrayType(T.StructType([T.StructField("legs", T.ArrayType(_LEG))]))),
])

FLOW_BODY = T.StructType([
    T.StructField("flowSegmentData", T.StructType([
        T.StructField("currentSpeed", T.StringType()),
        T.StructField("freeFlowSpeed", T.StringType()),
        T.StructField("currentTravelTime", T.StringType()),
        T.StructField("freeFlowTravelTime", T.StringType()),
        T.StructField("roadClosure", T.StringType()),
    ])),
])

WEATHER_BODY = T.StructType([
    T.StructField("current", T.StructType([
        T.StructField("condition", T.StructType([T.StructField("text", T.StringType())])),
        T.StructField("temp_c", T.StringType()),
        T.StructField("humidity", T.StringType()),
    ])),
])


def is_ok(status="status") -> Column:
    """A call succeeded when its status is 200; a null status is a failure."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == F.lit(OK_STATUS), F.lit(False))


def choose_reply(
    replies: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] | None = None,
    payload: Sequence[str] = ("status", "body", "fetched_at"),
    fail_order: Sequence[Column] = (),
) -> DataFrame:
    """One reply per request key: the first success in ``order``, else the latest call.

    ``order`` ranks successful replies (default: earliest ``fetched_at``). When a
    key has no success, its latest reply by ``fetched_at`` is taken (ties then by
    ``fail_order``), with ``ok`` false. Remaining ties go to the smallest body,
    nulls last; identical repeats are indistinguishable and so count once.

    This is a single ``groupBy`` with a ``min`` over an ordered struct, so Spark
    combines partially before the shuffle and no group is ever collected.
    """
    ok = is_ok("status")
    t = F.unix_micros(F.col("fetched_at"))
    order = list(order) if order is not None else [t]
    rank = [F.when(ok, c) for c in order] + [F.when(~ok, c) for c in (-t, *fail_order)]
    sort_key = F.struct(
        F.when(ok, F.lit(0)).otherwise(F.lit(1)).alias("k0"),
        *[c.alias(f"k{i + 1}") for i, c in enumerate(rank)],
        F.col("body").isNull().alias("kn"),
        F.col("body").alias("kb"),
        *[F.col(p).alias(f"p_{p}") for p in payload if p != "body"],
    )
    chosen = replies.groupBy(*keys).agg(F.min(sort_key).alias("_c"))
    return chosen.select(
        *keys,
        (F.col("_c.k0") == 0).alias("ok"),
        *[F.col("_c.kb" if p == "body" else f"_c.p_{p}").alias(p) for p in payload],
    )


def whole_number(text: Column, kind: str) -> Column:
    """A number's text as an integer, also when written like 45.0; null for fractions and other text."""
    return F.regexp_replace(text, r"\.0+$", "").try_cast(kind)


def parse_route(body: Column) -> Column:
    """The first leg of the first route, as struct(length_m, points)."""
    parsed = F.from_json(body, ROUTE_BODY)
    leg = F.get(F.get(parsed["routes"], 0)["legs"], 0)
    points = F.transform(
        leg["points"],
        lambda p: F.struct(
            p["latitude"].try_cast("double").alias("latitude"),
            p["longitude"].try_cast("double").alias("longitude"),
        ),
    )
    length = F.coalesce(whole_number(leg["summary"]["lengthInMeters"], "bigint"), F.lit(0).cast("bigint"))
    return F.struct(length.alias("length_m"), points.alias("points"))


def parse_flow(body: Column) -> Column:
    """``flowSegmentData`` of a flow reply with typed fields (null struct if absent)."""
    seg = F.from_json(body, FLOW_BODY)["flowSegmentData"]
    return F.when(
        seg.isNotNull(),
        F.struct(
            whole_number(seg["currentSpeed"], "int").alias("current_speed"),
            whole_number(seg["freeFlowSpeed"], "int").alias("free_flow_speed"),
            whole_number(seg["currentTravelTime"], "int").alias("current_travel_time"),
            whole_number(seg["freeFlowTravelTime"], "int").alias("free_flow_travel_time"),
            F.coalesce(seg["roadClosure"].try_cast("boolean"), F.lit(False)).alias("road_closure"),
        ),
    )


def parse_weather(body: Column) -> Column:
    """Condition text ('Unknown' if absent), temperature and humidity (0.0 if absent).

    An unparseable body counts as ``{}``.
    """
    cur = F.from_json(json_only(body), WEATHER_BODY)["current"]
    return F.struct(
        F.coalesce(cur["condition"]["text"], F.lit("Unknown")).alias("weather_conditions"),
        F.coalesce(cur["temp_c"].try_cast("double"), F.lit(0.0)).alias("temperature"),
        F.coalesce(cur["humidity"].try_cast("double"), F.lit(0.0)).alias("humidity"),
    )
