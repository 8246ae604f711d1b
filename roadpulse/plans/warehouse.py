"""The linked weather and traffic tables, and jobs over the stored tables.

A ``Warehouse`` is a folder of Parquet tables: ``roads`` (the catalogue),
``weather_data`` and ``traffic_data``, the last two partitioned by date.
Loads are replay-safe keyed appends: weather first, then traffic, whose
``weather_id`` must name a stored weather row. Identifiers are hashes of the
natural keys, so a replay computes the same ids.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schemas
from roadpulse.operators.keyed_append import append_new, ensure_table, first_per_key, read_stored
from roadpulse.plans.traffic import (
    OBSERVATIONS_SQL,
    kept_points_with_flow,
    observations_frame,
    observations_from_tables,
    split_requests,
)
from roadpulse.sources.messages import decode_traffic_requests
from roadpulse.session import checkpoint_root, job_folder, use_utc
from roadpulse.sources.tables import read_table

WEATHER_KEY = ("latitude", "longitude", "recorded_at")
TRAFFIC_KEY = ("road_id", "recorded_at")

# Freshness limit of the health check.
STALE_AFTER = "INTERVAL 20 MINUTES"
# Moment of the health report when none is given: the end of the recorded period.
REPORT_AS_OF = "2026-03-30 00:00:00"
PREVIEW_ROWS = 100


def _key_text(*cols: Column) -> Column:
    return F.concat_ws("|", *[c.cast("string") for c in cols])


def weather_id(lat: Column, lon: Column, recorded_at: Column) -> Column:
    """Deterministic id of a weather row from its (lat, lon, time) key."""
    return F.md5(_key_text(lat.cast("decimal(10,6)"), lon.cast("decimal(10,6)"), F.unix_micros(recorded_at)))


def traffic_id(road_id: Column, recorded_at: Column) -> Column:
    """Deterministic id of a traffic row from its (road, time) key."""
    return F.md5(_key_text(road_id, F.unix_micros(recorded_at)))


@dataclass(frozen=True)
class Warehouse:
    root: str

    @property
    def roads_path(self) -> str:
        return f"{self.root}/roads"

    @property
    def weather_path(self) -> str:
        return f"{self.root}/weather_data"

    @property
    def traffic_path(self) -> str:
        return f"{self.root}/traffic_data"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    def rejects(self, spark: SparkSession) -> DataFrame:
        ensure_table(spark, self.rejects_path, schemas.REJECTS, ["source"])
        return read_stored(spark, self.rejects_path, schemas.REJECTS)

    def roads(self, spark: SparkSession) -> DataFrame:
        ensure_table(spark, self.roads_path, schemas.ROADS)
        return read_stored(spark, self.roads_path, schemas.ROADS)

    def weather(self, spark: SparkSession) -> DataFrame:
        ensure_table(spark, self.weather_path, schemas.WEATHER, ["recorded_date"])
        return read_stored(spark, self.weather_path, schemas.WEATHER).drop("recorded_date")

    def traffic(self, spark: SparkSession) -> DataFrame:
        ensure_table(spark, self.traffic_path, schemas.TRAFFIC, ["recorded_date"])
        return read_stored(spark, self.traffic_path, schemas.TRAFFIC).drop("recorded_date")


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    return Warehouse(job_folder(spark, name))


def write_rejects(spark: SparkSession, wh: Warehouse, source: str, rejects: DataFrame, item_cols: list[str]) -> None:
    """Set rejected rows aside with their reason; the same reject is kept once across replays."""
    rows = rejects.select(
        F.lit(source).alias("source"),
        F.to_json(F.struct(*[F.col(c) for c in item_cols])).alias("item"),
        F.col("reason"),
        F.current_timestamp().alias("rejected_at"),
    )
    append_new(spark, rows, wh.rejects_path, schemas.REJECTS, ("source", "item", "reason"), ["source"])


def point_rejects(route_responses: DataFrame, flow_responses: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """Kept route points without a successful flow reply, or whose reply lacks a speed."""
    joined = points if points is not None else kept_points_with_flow(route_responses, flow_responses)
    reason = (
        F.when(F.col("ok").isNull(), F.lit("no_flow_reply"))
        .when(~F.col("ok"), F.lit("no_successful_reply"))
        .when(F.col("seg.current_speed").isNull() | F.col("seg.free_flow_speed").isNull(), F.lit("missing_speed"))
    )
    return joined.select("req_partition", "req_offset", "point_idx", reason.alias("reason")).filter(F.col("reason").isNotNull())


def weather_rows(observations: DataFrame) -> DataFrame:
    """One weather row per observation key, the first by (recorded_at, road_id)."""
    rows = observations.select(*WEATHER_KEY, "road_id", "weather_conditions", "temperature", "humidity")
    first = first_per_key(rows, WEATHER_KEY, ["road_id"])
    return first.select(
        weather_id(F.col("latitude"), F.col("longitude"), F.col("recorded_at")).alias("weather_id"),
        "latitude",
        "longitude",
        "weather_conditions",
        "temperature",
        "humidity",
        "recorded_at",
        F.to_date("recorded_at").alias("recorded_date"),
    )


def load_weather(spark: SparkSession, wh: Warehouse, observations: DataFrame) -> None:
    """Append the weather rows of a load; stored keys keep their row."""
    append_new(spark, weather_rows(observations), wh.weather_path, schemas.WEATHER, WEATHER_KEY, ["recorded_date"])


def weather_ids(spark: SparkSession, wh: Warehouse, observations: DataFrame) -> DataFrame:
    """Stored weather id for every distinct weather key of the load."""
    keys = observations.select(*WEATHER_KEY).distinct()
    stored = wh.weather(spark).select(*WEATHER_KEY, "weather_id")
    return stored.join(keys, list(WEATHER_KEY), "left_semi")


def link_weather(spark: SparkSession, wh: Warehouse, observations: DataFrame) -> DataFrame:
    """Observations with the id of the stored weather row of the same key (or null)."""
    ids = weather_ids(spark, wh, observations)
    obs = observations.drop("weather_conditions", "temperature", "humidity")
    return obs.join(ids, list(WEATHER_KEY), "left").select(
        *[c for c in schemas.columns(schemas.TRAFFIC, ("traffic_id", "recorded_date"))]
    )


def load_traffic(spark: SparkSession, wh: Warehouse, linked: DataFrame) -> None:
    """Append linked observations whose (road_id, recorded_at) is not stored."""
    rows = linked.select(
        traffic_id(F.col("road_id"), F.col("recorded_at")).alias("traffic_id"),
        *linked.columns,
        F.to_date("recorded_at").alias("recorded_date"),
    )
    append_new(spark, rows, wh.traffic_path, schemas.TRAFFIC, TRAFFIC_KEY, ["recorded_date"])


def load_observations(spark: SparkSession, wh: Warehouse, observations: DataFrame) -> None:
    """Weather first, then traffic, from one materialised set of observations.

    The observations are checkpointed once so the reply lookups run a single
    time for both writes.
    """
    checkpoint_root(spark)
    obs = observations.checkpoint()
    load_weather(spark, wh, obs)
    load_traffic(spark, wh, link_weather(spark, wh, obs))


def loaded_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse holding the catalogue and one load of all traffic requests.

    Requests with a bad road id and points without a usable reading are set aside.
    """
    use_utc(spark)
    wh = new_warehouse(spark)
    roads = read_table(spark, tables_dir, "roads")
    roads.write.mode("overwrite").parquet(wh.roads_path)
    route = read_table(spark, tables_dir, "route_responses")
    flow = read_table(spark, tables_dir, "flow_responses")
    # Thinning and the flow choice run once, for both the observations and the rejects.
    points = kept_points_with_flow(route, flow).checkpoint()
    requests = decode_traffic_requests(read_table(spark, tables_dir, "traffic_requests"))
    matched, bad_requests = split_requests(requests, roads)
    weather = read_table(spark, tables_dir, "weather_responses")
    load_observations(spark, wh, observations_frame(matched, route, weather, flow, points=points))
    write_rejects(spark, wh, "traffic_requests", bad_requests, ["partition", "offset", "road_id"])
    write_rejects(spark, wh, "flow_points", point_rejects(route, flow, points=points), ["req_partition", "req_offset", "point_idx"])
    return wh


def integrity_violations(traffic: DataFrame, roads: DataFrame, weather: DataFrame) -> DataFrame:
    """Rows breaking the table constraints, with a reason.

    Unknown road, unknown non-null weather id, or a repeated (road_id, recorded_at).
    """
    cols = ["traffic_id", "road_id", "recorded_at", "weather_id"]
    unknown_road = traffic.join(roads.select("road_id"), "road_id", "left_anti").select(
        *cols, F.lit("unknown_road").alias("reason")
    )
    with_weather = traffic.filter(F.col("weather_id").isNotNull())
    unknown_weather = with_weather.join(weather.select("weather_id"), "weather_id", "left_anti").select(
        *cols, F.lit("unknown_weather").alias("reason")
    )
    repeats = (
        traffic.groupBy(*TRAFFIC_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .join(traffic, list(TRAFFIC_KEY), "inner")
        .select(*cols, F.lit("repeated_key").alias("reason"))
    )
    return unknown_road.unionByName(unknown_weather).unionByName(repeats)


def delete_roads(spark: SparkSession, wh: Warehouse, road_ids: DataFrame) -> None:
    """Delete roads and, with them, their traffic rows; weather rows stay.

    Only the traffic date partitions holding a deleted road are rewritten.
    Remaining rows are staged first, since a table cannot be overwritten from
    itself; a partition left with no rows is overwritten with an empty file.
    Deleting twice equals deleting once.
    """
    ids = road_ids.select(F.col("road_id").cast("bigint").alias("road_id")).distinct()
    stage = job_folder(spark, "delete-stage")

    roads = wh.roads(spark)
    roads.join(ids, "road_id", "left_anti").write.mode("overwrite").parquet(f"{stage}/roads")
    read_stored(spark, f"{stage}/roads", schemas.ROADS).write.mode("overwrite").parquet(wh.roads_path)

    traffic = read_stored(spark, wh.traffic_path, schemas.TRAFFIC)
    # Dates holding a deleted road: at most one row per day, a bounded driver list.
    affected = [r.recorded_date for r in traffic.join(ids, "road_id", "left_semi").select("recorded_date").distinct().collect()]
    if not affected:
        return
    kept = traffic.filter(F.col("recorded_date").isin(affected)).join(ids, "road_id", "left_anti")
    kept.write.mode("overwrite").partitionBy("recorded_date").parquet(f"{stage}/traffic")
    staged = read_stored(spark, f"{stage}/traffic", schemas.TRAFFIC)
    still_filled = {r.recorded_date for r in staged.select("recorded_date").distinct().collect()}
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("recorded_date")
        .parquet(wh.traffic_path)
    )
    empty_part = spark.createDataFrame([], schemas.TRAFFIC).drop("recorded_date")
    for day in sorted(set(affected) - still_filled):
        empty_part.write.mode("overwrite").parquet(f"{wh.traffic_path}/recorded_date={day.isoformat()}")


def table_health_frame(spark: SparkSession, tables: Iterable[tuple[str, DataFrame, str]], as_of: str) -> DataFrame:
    """Row count, latest time and staleness per table at ``as_of`` (UTC)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.max(col).alias("latest")).select(
            F.lit(name).alias("table_name"), "row_count", "latest"
        )
        for name, df, col in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    as_of_ts = F.to_timestamp(F.lit(as_of))
    stale = F.col("latest").isNull() | (as_of_ts - F.col("latest") > F.expr(STALE_AFTER))
    return out.select("table_name", "row_count", "latest", stale.alias("stale"))


CSV_NULL = r"\N"
# Texts that are the null mark, or the mark behind further backslashes, get one more backslash.
_LIKE_NULL = r"^(\\+N)$"
_ESCAPED_NULL = r"^\\(\\+N)$"


def _texts_replaced(df: DataFrame, pattern: str, new: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: F.regexp_replace(F.col(f"`{name}`"), pattern, new) for name in texts})


def export_table(df: DataFrame, folder: str) -> tuple[str, str]:
    """Write ``df`` as UTF-8 CSV with a header and as JSON lines; return both folders.

    In the CSV a null is written as ``\\N``, a text ``\\N`` as ``\\\\N`` and an empty text as ``""``.
    """
    csv_dir, json_dir = f"{folder}/csv", f"{folder}/json"
    (
        _texts_replaced(df, _LIKE_NULL, r"\\$1").write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(csv_dir)
    )
    df.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(json_dir)
    return csv_dir, json_dir


def read_export_csv(spark: SparkSession, csv_dir: str, schema) -> DataFrame:
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(csv_dir)
    )
    return _texts_replaced(rows, _ESCAPED_NULL, "$1")


def read_export_json(spark: SparkSession, json_dir: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(json_dir)


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Expose tables to SQL as temporary views; return their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def run_statement(spark: SparkSession, sql_text: str) -> DataFrame:
    """Run one SQL statement: queries return rows, other statements run for effect."""
    return spark.sql(sql_text)


def list_tables(spark: SparkSession) -> DataFrame:
    """Schemas (namespaces) and tables visible to the console."""
    rows = [(t.namespace[0] if t.namespace else None, t.name, t.tableType, t.isTemporary) for t in spark.catalog.listTables()]
    return spark.createDataFrame(rows, "schema string, table_name string, table_type string, is_temporary boolean")


def weather_insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather table after loading every observation's weather row."""
    wh = loaded_warehouse(spark, tables_dir)
    return wh.weather(spark)


def weather_ids_for_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored weather ids of the load's weather keys."""
    wh = loaded_warehouse(spark, tables_dir)
    return weather_ids(spark, wh, observations_from_tables(spark, tables_dir))


def traffic_weather_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with the id of their stored weather row."""
    wh = loaded_warehouse(spark, tables_dir)
    return link_weather(spark, wh, observations_from_tables(spark, tables_dir))


def traffic_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic table after loading all traffic requests."""
    return loaded_warehouse(spark, tables_dir).traffic(spark)


def traffic_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of the loaded traffic table (none after a clean load)."""
    wh = loaded_warehouse(spark, tables_dir)
    return integrity_violations(wh.traffic(spark), wh.roads(spark), wh.weather(spark))


def road_delete_cascade(spark: SparkSession, tables_dir: str, road_ids: DataFrame) -> DataFrame:
    """Traffic rows left after deleting the given roads (weather rows are kept)."""
    wh = loaded_warehouse(spark, tables_dir)
    delete_roads(spark, wh, road_ids)
    return wh.traffic(spark).select("road_id", "recorded_at", "traffic_condition", "weather_id")


def table_health(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Row count, latest time and staleness of the road and traffic tables."""
    wh = loaded_warehouse(spark, tables_dir)
    return table_health_frame(
        spark,
        [
            ("roads", read_table(spark, tables_dir, "roads"), "created_at"),
            ("traffic_data", wh.traffic(spark), "recorded_at"),
        ],
        as_of,
    )


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 roads by road_id."""
    return read_table(spark, tables_dir, "roads").orderBy("road_id").limit(PREVIEW_ROWS)


def speed_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current speed against observation time over the whole traffic table."""
    traffic = loaded_warehouse(spark, tables_dir).traffic(spark)
    return traffic.select("road_id", "recorded_at", "current_speed").orderBy("recorded_at", "road_id")


def table_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the catalogue as CSV and JSON lines; return the rows read back from CSV."""
    use_utc(spark)
    roads = read_table(spark, tables_dir, "roads").select(*schemas.columns(schemas.ROADS))
    csv_dir, _ = export_table(roads, job_folder(spark, "export"))
    return read_export_csv(spark, csv_dir, schemas.ROADS)


def adhoc_sql(spark: SparkSession, tables_dir: str, sql_text: str = "SELECT * FROM roads") -> DataFrame:
    """Run console SQL over a copy of the road, weather and traffic tables of its own."""
    wh = loaded_warehouse(spark, tables_dir)
    register_tables(
        spark,
        {"roads": wh.roads(spark), "weather_data": wh.weather(spark), "traffic_data": wh.traffic(spark)},
    )
    return run_statement(spark, sql_text)


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

_WEATHER_ROWS = """,
weather_rows AS (
    SELECT md5(CAST(CAST(latitude AS DECIMAL(10, 6)) AS VARCHAR) || '|' || CAST(CAST(longitude AS DECIMAL(10, 6)) AS VARCHAR)
               || '|' || CAST(epoch_us(recorded_at) AS VARCHAR)) AS weather_id,
           latitude, longitude, weather_conditions, temperature, humidity, recorded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY latitude, longitude, recorded_at ORDER BY road_id) AS wn
        FROM observations
    ) WHERE wn = 1
),
linked AS (
    SELECT o.* EXCLUDE (weather_conditions, temperature, humidity), w.weather_id
    FROM observations o
    LEFT JOIN weather_rows w ON w.latitude = o.latitude AND w.longitude = o.longitude AND w.recorded_at = o.recorded_at
),
traffic_rows AS (
    SELECT md5(CAST(road_id AS VARCHAR) || '|' || CAST(epoch_us(recorded_at) AS VARCHAR)) AS traffic_id, * FROM linked
)"""

WEATHER_INSERT_IGNORE_SQL = OBSERVATIONS_SQL + _WEATHER_ROWS + """
SELECT * FROM weather_rows"""

WEATHER_IDS_FOR_BATCH_SQL = OBSERVATIONS_SQL + _WEATHER_ROWS + """
SELECT latitude, longitude, recorded_at, weather_id FROM weather_rows"""

TRAFFIC_WEATHER_LINK_SQL = OBSERVATIONS_SQL + _WEATHER_ROWS + """
SELECT * FROM linked"""

TRAFFIC_INSERT_SQL = OBSERVATIONS_SQL + _WEATHER_ROWS + """
SELECT * FROM traffic_rows"""

SPEED_OVER_TIME_SQL = OBSERVATIONS_SQL + """
SELECT road_id, recorded_at, current_speed FROM observations"""

TABLE_HEALTH_SQL = OBSERVATIONS_SQL + """,
t AS (
    SELECT 'roads' AS table_name, count(*) AS row_count, max(created_at) AS latest FROM roads
    UNION ALL SELECT 'traffic_data', count(*), max(recorded_at) FROM observations
)
SELECT table_name, row_count, latest,
       latest IS NULL OR TIMESTAMPTZ '2026-03-30 00:00:00+00' - latest > INTERVAL 20 MINUTE AS stale
FROM t"""

TABLE_PREVIEW_SQL = """
SELECT * FROM roads ORDER BY road_id LIMIT 100"""

TABLE_EXPORT_SQL = """
SELECT * FROM roads"""

ADHOC_SQL_SQL = """
SELECT * FROM roads"""

TRAFFIC_INTEGRITY_CHECK_SQL = OBSERVATIONS_SQL + _WEATHER_ROWS + """,
repeats AS (SELECT road_id, recorded_at FROM traffic_rows GROUP BY road_id, recorded_at HAVING count(*) > 1)
SELECT traffic_id, road_id, recorded_at, weather_id, 'unknown_road' AS reason
FROM traffic_rows t WHERE NOT EXISTS (SELECT 1 FROM roads r WHERE r.road_id = t.road_id)
UNION ALL
SELECT traffic_id, road_id, recorded_at, weather_id, 'unknown_weather'
FROM traffic_rows t WHERE weather_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM weather_rows w WHERE w.weather_id = t.weather_id)
UNION ALL
SELECT t.traffic_id, t.road_id, t.recorded_at, t.weather_id, 'repeated_key'
FROM traffic_rows t JOIN repeats r ON r.road_id = t.road_id AND r.recorded_at = t.recorded_at"""
