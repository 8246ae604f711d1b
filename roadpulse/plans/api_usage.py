"""Service usage and health: daily successful calls, failure streaks, down flags.

A call succeeds when its status is 200 (a null status is a network error).
Usage is counted per UTC day and service; 'tomtom' covers the route and flow
endpoints, 'weather' the weather endpoint, and road discovery ('overpass')
is not tracked. A service counts as down once more than 4 calls in a row
have failed that day, until its next success.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.replies import is_ok
from roadpulse.functions.urls import redact_key
from roadpulse.operators.streaks import last_streak, reset_streaks
from roadpulse.session import use_utc
from roadpulse.sources.tables import read_table

TRACKED_APIS = ("tomtom", "weather")
DOWN_AFTER = 4


def tracked_calls(calls: DataFrame) -> DataFrame:
    """Tracked calls with their UTC day and success flag."""
    return calls.filter(F.col("api").isin(*TRACKED_APIS)).select(
        "call_id", "called_at", F.to_date("called_at").alias("day"), "api", is_ok("status").alias("ok")
    )


def day_grid(calls: DataFrame) -> DataFrame:
    """Every UTC day from the first to the last call of any service, per tracked service.

    The span is one aggregate row; the days are generated from it on an executor.
    """
    span = calls.agg(F.min(F.to_date("called_at")).alias("lo"), F.max(F.to_date("called_at")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    apis = F.array(*[F.lit(a) for a in TRACKED_APIS])
    return days.select("day", F.explode(apis).alias("api"))


def daily_usage_frame(calls: DataFrame) -> DataFrame:
    counts = tracked_calls(calls).groupBy("day", "api").agg(F.count_if(F.col("ok")).alias("count"))
    return day_grid(calls).join(counts, ["day", "api"], "left").select(
        "day", "api", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def failure_streak_frame(calls: DataFrame) -> DataFrame:
    tracked = tracked_calls(calls)
    per_call, _ = reset_streaks(tracked, ["day", "api"], "called_at", "call_id", "ok")
    return per_call.select(
        "call_id", "day", "api", "failures", (F.col("failures") > DOWN_AFTER).alias("is_down")
    )


def status_daily_frame(calls: DataFrame) -> DataFrame:
    """Per day and service: successes, and the streak and down flag after its last call."""
    tracked = tracked_calls(calls)
    _, buckets = reset_streaks(tracked, ["day", "api"], "called_at", "call_id", "ok")
    last = last_streak(buckets, ["day", "api"])
    out = day_grid(calls).join(last, ["day", "api"], "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return out.select(
        "day",
        "api",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        failures.alias("failures"),
        (failures > DOWN_AFTER).alias("is_down"),
    )


def api_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful calls per UTC day for the traffic and weather services."""
    use_utc(spark)
    return daily_usage_frame(read_table(spark, tables_dir, "api_calls"))


def api_failure_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tracked call with the failure streak and down flag after it."""
    use_utc(spark)
    return failure_streak_frame(read_table(spark, tables_dir, "api_calls"))


def api_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily successful-call count, end-of-day failure streak and down flag per service."""
    use_utc(spark)
    return status_daily_frame(read_table(spark, tables_dir, "api_calls"))


def redact_request_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded request URL with its secret key replaced by ****."""
    return read_table(spark, tables_dir, "api_calls").select("call_id", redact_key("url").alias("safe_url"))


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

_CALLS = """
calls AS (
    SELECT call_id, called_at, CAST(timezone('UTC', called_at) AS DATE) AS day, api,
           coalesce(status = 200, false) AS ok
    FROM api_calls WHERE api IN ('tomtom', 'weather')
),
grid AS (
    SELECT CAST(d AS DATE) AS day, a.api
    FROM (SELECT min(CAST(timezone('UTC', called_at) AS DATE)) AS lo, max(CAST(timezone('UTC', called_at) AS DATE)) AS hi FROM api_calls) s,
         generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d),
         (VALUES ('tomtom'), ('weather')) a(api)
),
runs AS (
    SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (
        PARTITION BY day, api ORDER BY called_at, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM calls
),
streaks AS (
    SELECT *, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (
        PARTITION BY day, api, run ORDER BY called_at, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS failures
    FROM runs
)"""

API_DAILY_USAGE_SQL = "WITH " + _CALLS + """
SELECT g.day, g.api, coalesce(sum(CASE WHEN c.ok THEN 1 ELSE 0 END), 0) AS count
FROM grid g LEFT JOIN calls c ON c.day = g.day AND c.api = g.api
GROUP BY g.day, g.api"""

API_FAILURE_STREAK_SQL = "WITH " + _CALLS + """
SELECT call_id, day, api, failures, failures > 4 AS is_down FROM streaks"""

API_STATUS_DAILY_SQL = "WITH " + _CALLS + """,
last_call AS (
    SELECT day, api, arg_max(failures, (called_at, call_id)) AS failures,
           sum(CASE WHEN ok THEN 1 ELSE 0 END) AS count
    FROM streaks GROUP BY day, api
)
SELECT g.day, g.api, coalesce(l.count, 0) AS count, coalesce(l.failures, 0) AS failures,
       coalesce(l.failures, 0) > 4 AS is_down
FROM grid g LEFT JOIN last_call l ON l.day = g.day AND l.api = g.api"""

REDACT_REQUEST_KEYS_SQL = """
SELECT call_id, regexp_replace(url, '([?&][kK][eE][yY]=)[^&]*', '\\1****', 'g') AS safe_url FROM api_calls"""
