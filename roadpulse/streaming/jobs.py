"""Continuous versions of the ingest and metric jobs.

Each job reads its table as a stream, keeps progress in a checkpoint folder
and writes replay-safe results, so the final tables after a stop and restart
equal those of one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schemas
from roadpulse.operators.keyed_append import read_stored
from roadpulse.operators.windows import step_end, trailing_sums
from roadpulse.plans import api_usage
from roadpulse.plans import app_logs as app_logs_sql
from roadpulse.plans import warehouse as warehouse_sql
from roadpulse.plans.app_logs import app_entries
from roadpulse.plans.roads import append_roads, roads_from_messages, seeded_warehouse
from roadpulse.plans.traffic import kept_points_with_flow, observations_frame, split_requests
from roadpulse.plans.warehouse import Warehouse, load_observations, point_rejects, write_rejects
from roadpulse.session import job_folder, use_utc
from roadpulse.sources.messages import decode_traffic_requests, tail_messages, value_text
from roadpulse.sources.tables import read_table
from roadpulse.streaming.common import add_summary, read_summaries, run_until_caught_up, table_stream

TRAILING = "5 minutes"
EVERY = "1 minute"


# ---- roads -------------------------------------------------------------------------------------


def road_ingest(messages: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Load road topic records into the catalogue, one replay-safe append per micro-batch."""

    def load(batch: DataFrame, _batch_id: int) -> None:
        cands, rejects = roads_from_messages(batch)
        write_rejects(batch.sparkSession, wh, "road_messages", rejects, ["partition", "offset", "pos"])
        append_roads(batch.sparkSession, wh, cands)

    run_until_caught_up(messages.writeStream.foreachBatch(load), checkpoint)


# ---- traffic -----------------------------------------------------------------------------------


def traffic_enrich(
    messages: DataFrame,
    roads: DataFrame,
    route: DataFrame,
    weather: DataFrame,
    flow: DataFrame,
    wh: Warehouse,
    checkpoint: str,
) -> None:
    """Turn each micro-batch of requests into weather rows, then traffic rows."""

    def load(batch: DataFrame, _batch_id: int) -> None:
        s = batch.sparkSession
        requests = decode_traffic_requests(batch)
        matched, bad_requests = split_requests(requests, roads)
        # Only this batch's replies are read into the reply choice, so a batch
        # shuffles its own replies rather than whole reply tables.
        ours = matched.select(F.col("partition").alias("req_partition"), F.col("offset").alias("req_offset")).checkpoint()
        key = ["req_partition", "req_offset"]
        b_route = route.join(ours, key, "left_semi")
        b_weather = weather.join(ours, key, "left_semi")
        b_flow = flow.join(ours, key, "left_semi")
        points = kept_points_with_flow(b_route, b_flow).checkpoint()
        load_observations(s, wh, observations_frame(matched, b_route, b_weather, b_flow, points=points))
        write_rejects(s, wh, "traffic_requests", bad_requests, ["partition", "offset", "road_id"])
        bad_points = point_rejects(b_route, b_flow, points=points)
        write_rejects(s, wh, "flow_points", bad_points, ["req_partition", "req_offset", "point_idx"])

    run_until_caught_up(messages.writeStream.foreachBatch(load), checkpoint)


# ---- log metrics -------------------------------------------------------------------------------

_METRIC_KEYS = ["job", "component", "stage"]
MINUTE_COUNTS = "minute timestamp, job string, component string, stage string, n bigint"


def log_metrics(records: DataFrame, sink: str, checkpoint: str) -> None:
    """Counts of a stream of application records per minute, job, component and stage.

    Each batch adds its own counts, so nothing is held in memory between batches. Whether
    a record is too late is told by its arrival alone: one dated ahead doesn't
    shut out others.
    """

    def counts(batch: DataFrame) -> DataFrame:
        minute = step_end(F.col("ts"), EVERY).alias("minute")
        return app_entries(batch).groupBy(minute, *_METRIC_KEYS).agg(F.count(F.lit(1)).alias("n"))

    run_until_caught_up(records.writeStream.foreachBatch(add_summary(sink, counts)), checkpoint)


def log_metrics_table(spark: SparkSession, sink: str) -> DataFrame:
    """The trailing five-minute counts as of the last batch."""
    return trailing_sums(read_summaries(spark, sink, MINUTE_COUNTS), _METRIC_KEYS, TRAILING, EVERY, "minute", "n").select(
        "eval_ts", *_METRIC_KEYS, F.col("n").alias("entry_count")
    )


# ---- API status --------------------------------------------------------------------------------

CALL_SUMMARIES = "day date, api string, successes bigint, failed boolean, call struct<called_at: timestamp, call_id: bigint>"
_SERVICE_DAY = ["day", "api"]


def summarise_calls(calls: DataFrame) -> DataFrame:
    """What a batch of calls says about each day and service, in rows that add up in any order.

    One row has the number of successes and the latest one; one more row follows for each failure after it.
    Earlier failures can't matter any more, whatever arrives later.
    """
    tracked = api_usage.tracked_calls(calls).withColumn("call", F.struct("called_at", "call_id"))
    latest = tracked.groupBy(*_SERVICE_DAY).agg(
        F.count_if("ok").alias("successes"), F.max(F.when(F.col("ok"), F.col("call"))).alias("latest")
    )
    failures = tracked.where(~F.col("ok")).join(latest, _SERVICE_DAY).where(_after_latest())
    return latest.select(*_SERVICE_DAY, "successes", F.lit(False).alias("failed"), F.col("latest").alias("call")).union(
        failures.select(*_SERVICE_DAY, F.lit(0).cast("bigint"), F.lit(True), "call")
    )


def _after_latest() -> Column:
    return F.col("latest").isNull() | (F.col("call") > F.col("latest"))


def api_status(calls: DataFrame, sink: str, checkpoint: str) -> None:
    """Keeps the summaries of a stream of service calls."""
    run_until_caught_up(calls.writeStream.foreachBatch(add_summary(sink, summarise_calls)), checkpoint)


def api_status_table(spark: SparkSession, sink: str, calls: DataFrame) -> DataFrame:
    """Status rows as of the last batch, with (0, 0, false) for days without tracked calls."""
    summaries = read_summaries(spark, sink, CALL_SUMMARIES)
    latest = summaries.groupBy(*_SERVICE_DAY).agg(
        F.sum("successes").alias("count"), F.max(F.when(~F.col("failed"), F.col("call"))).alias("latest")
    )
    streaks = (
        summaries.where("failed").join(latest, _SERVICE_DAY).where(_after_latest())
        .groupBy(*_SERVICE_DAY).agg(F.count(F.lit(1)).alias("failures"))
    )
    out = api_usage.day_grid(calls).join(latest, _SERVICE_DAY, "left").join(streaks, _SERVICE_DAY, "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return out.select(
        *_SERVICE_DAY,
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        failures.alias("failures"),
        (failures > api_usage.DOWN_AFTER).alias("is_down"),
    )


# ---- message tail ------------------------------------------------------------------------------

TAIL_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def message_tail_stream(messages: DataFrame, folder: str, n: int = 10) -> None:
    """Keep the last ``n`` records of a topic: each batch merges its top ``n`` with the kept ones."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        kept_path = f"{folder}/tail-{batch_id - 1}"
        fresh = batch.select("partition", "offset", "timestamp", F.encode(value_text("value"), "UTF-8").alias("value"))
        if batch_id > 0:
            # Every earlier batch left its tail; a re-run batch merges with the same one.
            kept = s.read.schema(TAIL_SCHEMA).parquet(kept_path).select(
                "partition", "offset", "timestamp", F.encode("value", "UTF-8").alias("value")
            )
            fresh = fresh.unionByName(kept)
        tail_messages(fresh, n).write.mode("overwrite").parquet(f"{folder}/tail-{batch_id}")

    run_until_caught_up(messages.writeStream.foreachBatch(merge), f"{folder}/checkpoint")


# ---- jobs over the given tables ----------------------------------------------------------------


def stream_road_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue after streaming the whole road topic into it."""
    wh = seeded_warehouse(spark, tables_dir)
    road_ingest(table_stream(spark, tables_dir, "road_messages"), wh, job_folder(spark, "road-ingest-checkpoint"))
    return read_stored(spark, wh.roads_path, schemas.ROADS)


def stream_traffic_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic table after streaming every traffic request through the enrich chain."""
    use_utc(spark)
    wh = Warehouse(job_folder(spark, "enrich"))
    roads = read_table(spark, tables_dir, "roads")
    roads.write.mode("overwrite").parquet(wh.roads_path)
    traffic_enrich(
        table_stream(spark, tables_dir, "traffic_requests"),
        roads,
        read_table(spark, tables_dir, "route_responses"),
        read_table(spark, tables_dir, "weather_responses"),
        read_table(spark, tables_dir, "flow_responses"),
        wh,
        job_folder(spark, "enrich-checkpoint"),
    )
    return wh.traffic(spark)


def stream_log_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final five-minute trailing counts after streaming all application records."""
    use_utc(spark)
    folder = job_folder(spark, "log-metrics")
    log_metrics(table_stream(spark, tables_dir, "app_log_records"), f"{folder}/counts", f"{folder}/checkpoint")
    return log_metrics_table(spark, f"{folder}/counts")


def stream_api_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final daily status per service after streaming all calls."""
    use_utc(spark)
    folder = job_folder(spark, "api-status")
    api_status(table_stream(spark, tables_dir, "api_calls"), f"{folder}/calls", f"{folder}/checkpoint")
    return api_status_table(spark, f"{folder}/calls", read_table(spark, tables_dir, "api_calls"))


def message_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last ten records of the traffic topic."""
    return tail_messages(read_table(spark, tables_dir, "traffic_requests"), 10)


# ---- reference SQL (DuckDB): the final tables equal their batch counterparts ---------------------

STREAM_LOG_METRICS_SQL = "WITH " + app_logs_sql.ENTRIES_SQL + app_logs_sql.trailing_counts_sql(
    "SELECT * FROM entries", "job, component, stage"
)
STREAM_API_STATUS_SQL = api_usage.API_STATUS_DAILY_SQL
STREAM_TRAFFIC_ENRICH_SQL = warehouse_sql.TRAFFIC_INSERT_SQL
MESSAGE_TAIL_SQL = """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS INTEGER) AS rank,
           partition, "offset", timestamp, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value
    FROM (SELECT DISTINCT ON (partition, "offset") * FROM traffic_requests)
) WHERE rank <= 10"""
