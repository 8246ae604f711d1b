"""Application logs: ingest, parsing, selection and the dashboard queries.

Records carry level, job, component, service_name, stage, a formatted
message and a nanosecond time. Ingest turns them into log entries: five
labels, a microsecond ``ts``, and a JSON line of level, message text,
timestamp and stage. Entries arriving more than 168 hours after their own
time are rejected, on the recorded arrival time.

All dashboard series are trailing-window counts (``count_over_time``) over
the entries, grouped by one or more labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions.json import is_json, json_only
from roadpulse.functions.logs import (
    LINE_TIME_FORMAT,
    UNKNOWN_STAGE,
    arrived_in_time,
    first_line,
    json_line,
    line_values,
    message_text,
    ns_to_ts,
    whole_match,
)
from roadpulse.operators.windows import count_over_time, step_grid
from roadpulse.session import job_folder, use_utc
from roadpulse.sources.tables import read_table

LABELS = ("level", "job", "component", "service_name", "stage")

# Dashboard defaults: trailing five minutes evaluated every minute.
TRAILING = "5 minutes"
EVERY = "1 minute"

# Default selection of the dashboard variables.
DEFAULT_JOB = "traffic_consumer"
DEFAULT_COMPONENT = "api"
DEFAULT_STAGE = "tomtom_api"
# Default reporting span (from, to] of the dashboard: the recorded period.
SPAN_FROM = "2026-03-02 00:00:00"
SPAN_TO = "2026-03-31 00:00:00"

# Names of the three error-rate figures.
ERROR_COUNT = "logs of critical/Error"
TOTAL_COUNT = "Total Logs"
ERROR_SHARE = "Percentage of critical/Error"

LATEST_N = 500


def app_entries(records: DataFrame, late_filter: bool = True, spaced: bool = True) -> DataFrame:
    """Log entries of application records: labels, ts, message text and JSON line.

    ``spaced`` tells whether a level marker counts only after a space.
    """
    ts = ns_to_ts(F.col("ts_ns"))
    level = F.upper(F.col("level"))
    stage = F.coalesce(F.col("stage"), F.lit(UNKNOWN_STAGE))
    msg = message_text(F.col("message"), spaced=spaced)
    entries = records.select(
        "ts_ns",
        ts.alias("ts"),
        "received_at",
        level.alias("level"),
        "job",
        "component",
        "service_name",
        stage.alias("stage"),
        msg.alias("message"),
    )
    if late_filter:
        entries = entries.filter(arrived_in_time(F.col("received_at"), F.col("ts")))
    return entries.withColumn(
        "line", json_line(F.col("level"), F.col("message"), F.col("ts"), F.col("stage"))
    ).drop("received_at")


def to_log_table(entries: DataFrame) -> DataFrame:
    """Entries in the shared ``logs`` shape: ts, ts_ns, labels map, line, date, job."""
    labels = F.create_map(*[x for lab in LABELS for x in (F.lit(lab), F.col(lab))])
    return entries.select(
        "ts", "ts_ns", labels.alias("labels"), "line", F.to_date("ts").alias("date"), "job"
    )


def write_logs(entries: DataFrame, path: str) -> None:
    """Append entries to a logs table partitioned by date and job."""
    rows = to_log_table(entries).repartitionByRange("date", "job", "ts")
    rows.write.mode("append").partitionBy("date", "job").parquet(path)


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """App entries back from a logs table."""
    logs = spark.read.schema(schemas.LOGS).parquet(path)  # the folder has no files if all entries came late
    v = line_values(F.col("line"))
    return logs.select(
        "ts_ns",
        "ts",
        *[F.col("labels")[lab].alias(lab) for lab in LABELS],
        v["message"].alias("message"),
        "line",
    )


def select_labels(entries: DataFrame, matchers: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Keep entries whose labels satisfy every matcher (label, op, value).

    ``=`` and ``!=`` compare whole values; ``=~`` and ``!~`` are regexes that
    must match the whole value. A missing label equals ''.
    """
    out = entries
    for label, op, value in matchers:
        col = F.coalesce(F.col(label), F.lit(""))
        if op == "=" and value != "":
            # Plain equality says the same for a non-empty value and reaches the Parquet scan.
            cond = F.col(label) == F.lit(value)
        elif op == "=":
            cond = col == F.lit(value)
        elif op == "!=":
            cond = col != F.lit(value)
        elif op == "=~":
            cond = whole_match(col, value)
        elif op == "!~":
            cond = ~whole_match(col, value)
        else:
            raise ValueError(f"unknown matcher {op!r}")
        out = out.filter(cond)
    return out


def in_span(entries: DataFrame, start: str, end: str, ts: str = "ts") -> DataFrame:
    """Entries with time in (start, end], both UTC."""
    return entries.filter((F.col(ts) > F.to_timestamp(F.lit(start))) & (F.col(ts) <= F.to_timestamp(F.lit(end))))


def line_matches(pattern: str, values: list | None = None):
    """Condition: the pattern occurs anywhere in one of the JSON line's four values.

    ``values`` are the four value columns when the entries still carry them;
    otherwise the stored line is parsed.
    """
    if pattern == "":
        return F.lit(True)
    if values is None:
        v = line_values(F.col("line"))
        values = [v[f] for f in ("level", "message", "timestamp", "stage")]
    hits = [F.coalesce(c.rlike(pattern), F.lit(False)) for c in values]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def filter_lines(entries: DataFrame, pattern: str) -> DataFrame:
    """Entries whose line matches ``pattern`` in any of its four values."""
    if {"level", "message", "ts", "stage"} <= set(entries.columns):
        values = [F.col("level"), F.col("message"), F.date_format("ts", LINE_TIME_FORMAT), F.col("stage")]
        return entries.filter(line_matches(pattern, values))
    return entries.filter(line_matches(pattern))


def nonempty_stage(entries: DataFrame) -> DataFrame:
    return entries.filter(F.coalesce(F.col("stage"), F.lit("")) != "")


def push_entries(records: DataFrame) -> DataFrame:
    """The push payload per record: labels map, nanosecond time text, line, payload."""
    entries = app_entries(records, late_filter=False, spaced=False)
    labels = F.create_map(*[x for lab in LABELS for x in (F.lit(lab), F.col(lab))])
    ts_text = F.col("ts_ns").cast("string")
    payload = F.to_json(
        F.struct(
            F.array(
                F.struct(labels.alias("stream"), F.array(F.array(ts_text, F.col("line"))).alias("values"))
            ).alias("streams")
        )
    )
    return entries.select(ts_text.alias("ts_ns"), labels.alias("labels"), "line", payload.alias("payload"))


def entries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_entries(read_table(spark, tables_dir, "app_log_records"))


def error_percentage_frame(entries: DataFrame) -> DataFrame:
    """Error-level count, total and percentage: one aggregate, three rows."""
    is_err = F.col("level").isin("ERROR", "CRITICAL")
    agg = entries.agg(
        F.count_if(is_err).cast("double").alias("e"), F.count(F.lit(1)).cast("double").alias("n")
    )
    pct = F.coalesce(F.try_divide(F.col("e"), F.col("n")) * F.lit(100.0), F.lit(0.0))
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit(ERROR_COUNT).alias("log_type"), F.col("e").alias("value")),
                F.struct(F.lit(TOTAL_COUNT).alias("log_type"), F.col("n").alias("value")),
                F.struct(F.lit(ERROR_SHARE).alias("log_type"), pct.alias("value")),
            )
        )
    )


def label_values_frame(entries: DataFrame) -> DataFrame:
    """Distinct job; (job, component); (job, component, stage): the variable cascade."""
    jobs = entries.select(
        F.lit("job").alias("label"), "job", F.lit(None).cast("string").alias("component"), F.col("job").alias("value")
    ).distinct()
    comps = entries.select(
        F.lit("component").alias("label"), "job", "component", F.col("component").alias("value")
    ).distinct()
    stages = entries.select(F.lit("stage").alias("label"), "job", "component", F.col("stage").alias("value")).distinct()
    return jobs.unionByName(comps).unionByName(stages)


def or_default(series: DataFrame, grid: DataFrame, label: str, value_col: str, default: int = 0) -> DataFrame:
    """``series or vector(default)``: add an unlabelled row where a step has none."""
    unlabelled = series.filter(F.col(label).isNull()).select("eval_ts")
    missing = grid.join(unlabelled, "eval_ts", "left_anti")
    filler = missing.select(
        "eval_ts", F.lit(None).cast("string").alias(label), F.lit(default).cast("bigint").alias(value_col)
    )
    return series.select("eval_ts", label, value_col).unionByName(filler)


# ---- jobs -------------------------------------------------------------------------------------


def app_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store application records as log entries (partitioned by date and job)."""
    use_utc(spark)
    path = f"{job_folder(spark, 'logs')}/logs"
    write_logs(entries_from_tables(spark, tables_dir), path)
    return read_logs(spark, path).select(
        "ts_ns", "ts", *LABELS, "message", "line"
    )


def app_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message text after the level marker of every record."""
    recs = read_table(spark, tables_dir, "app_log_records")
    return recs.select("ts_ns", "job", message_text(F.col("message")).alias("text"))


def log_push_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-store push entry of every record."""
    return push_entries(read_table(spark, tables_dir, "app_log_records"))


def late_log_filter(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-30 00:00:00") -> DataFrame:
    """Records arriving at most 168 hours late and no older than 30 days before ``as_of``."""
    recs = read_table(spark, tables_dir, "app_log_records")
    ts = ns_to_ts(F.col("ts_ns"))
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr("INTERVAL 30 DAYS")
    return recs.filter(arrived_in_time(F.col("received_at"), ts) & (ts >= cutoff))


def log_label_select(
    spark: SparkSession,
    tables_dir: str,
    matchers: Sequence[tuple[str, str, str]] = (("job", "=", DEFAULT_JOB), ("stage", "=~", ".+"), ("level", "=~", "CRITICAL|ERROR")),
    start: str = SPAN_FROM,
    end: str = SPAN_TO,
) -> DataFrame:
    """Entries selected by label matchers within (start, end]."""
    sel = in_span(select_labels(entries_from_tables(spark, tables_dir), matchers), start, end)
    return sel.select("ts_ns", *LABELS, "message")


def log_line_filter(spark: SparkSession, tables_dir: str, pattern: str = "(?i)error|CRITICAL") -> DataFrame:
    """Entries whose JSON line matches ``pattern`` in any of its values."""
    return filter_lines(entries_from_tables(spark, tables_dir), pattern).select(
        "ts_ns", "level", "job", "component", "stage", "message"
    )


def app_log_table(spark: SparkSession, tables_dir: str, job: str = DEFAULT_JOB, component: str = DEFAULT_COMPONENT) -> DataFrame:
    """One job and component's entries as a table, newest first."""
    sel = select_labels(entries_from_tables(spark, tables_dir), [("job", "=", job), ("component", "=", component)])
    v = line_values(F.col("line"))
    return sel.select(
        "ts_ns",
        v["timestamp"].alias("timestamp"),
        v["stage"].alias("stage"),
        v["level"].alias("level"),
        v["message"].alias("message"),
    ).orderBy(F.col("ts_ns").desc(), F.xxhash64("stage", "level", "message").desc())


def latest_logs(spark: SparkSession, tables_dir: str, job: str = DEFAULT_JOB, n: int = LATEST_N) -> DataFrame:
    """The newest ``n`` entries of one job, ranked from 1."""
    from pyspark.sql.window import Window

    order = [
        F.col("ts_ns").desc(),
        F.col("message").asc_nulls_last(),
        F.col("component").asc_nulls_last(),
        F.col("stage").asc_nulls_last(),
    ]
    sel = select_labels(entries_from_tables(spark, tables_dir), [("job", "=", job)])
    top = sel.select("ts_ns", "level", "component", "stage", "message").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "ts_ns",
        "level",
        "component",
        "stage",
        "message",
    )


def label_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of job, component per job and stage per job and component."""
    return label_values_frame(entries_from_tables(spark, tables_dir))


def count_over_time_by_job(spark: SparkSession, tables_dir: str, by: Sequence[str] = ("job",), range_: str = TRAILING, step: str = EVERY) -> DataFrame:
    """Entries per label group in a trailing window at every step."""
    return count_over_time(entries_from_tables(spark, tables_dir), list(by), range_, step)


def errors_per_stage(spark: SparkSession, tables_dir: str, job: str = DEFAULT_JOB, component: str = DEFAULT_COMPONENT) -> DataFrame:
    """Per stage, lines mentioning error in any case or CRITICAL, over a trailing five minutes."""
    sel = nonempty_stage(select_labels(entries_from_tables(spark, tables_dir), [("job", "=", job), ("component", "=", component)]))
    return count_over_time(filter_lines(sel, "(?i)error|CRITICAL"), ["stage"], TRAILING, EVERY, name="error_count")


def volume_per_stage_frame(entries: DataFrame, job: str, component: str) -> DataFrame:
    sel = nonempty_stage(select_labels(entries, [("job", "=", job), ("component", "=", component)]))
    return count_over_time(sel, ["stage"], TRAILING, EVERY)


def volume_per_stage(spark: SparkSession, tables_dir: str, job: str = DEFAULT_JOB, component: str = DEFAULT_COMPONENT) -> DataFrame:
    """Entries per non-empty stage over a trailing five minutes."""
    return volume_per_stage_frame(entries_from_tables(spark, tables_dir), job, component)


def error_count_per_stream(
    spark: SparkSession,
    tables_dir: str,
    matchers: Sequence[tuple[str, str, str]] = (("job", "=~", DEFAULT_JOB), ("component", "=~", ".+"), ("stage", "=~", ".+")),
) -> DataFrame:
    """Per full label set, lines containing upper-case CRITICAL or ERROR, trailing five minutes."""
    sel = filter_lines(select_labels(entries_from_tables(spark, tables_dir), matchers), "CRITICAL|ERROR")
    return count_over_time(sel, list(LABELS), TRAILING, EVERY, name="error_count")


def level_distribution(
    spark: SparkSession, tables_dir: str, job: str = DEFAULT_JOB, component: str = DEFAULT_COMPONENT, stage: str = DEFAULT_STAGE
) -> DataFrame:
    """Entries per level of one job, component and stage, trailing five minutes."""
    sel = select_labels(entries_from_tables(spark, tables_dir), [("job", "=", job), ("component", "=", component), ("stage", "=", stage)])
    return count_over_time(sel, ["level"], TRAILING, EVERY)


def error_percentage(
    spark: SparkSession,
    tables_dir: str,
    job: str = DEFAULT_JOB,
    component: str = DEFAULT_COMPONENT,
    stage: str = DEFAULT_STAGE,
    start: str = SPAN_FROM,
    end: str = SPAN_TO,
) -> DataFrame:
    """Error-level count, total count and error percentage over (start, end]."""
    sel = select_labels(entries_from_tables(spark, tables_dir), [("job", "=", job), ("component", "=", component), ("stage", "=", stage)])
    return error_percentage_frame(in_span(sel, start, end))


def volume_per_component(spark: SparkSession, tables_dir: str, job_pattern: str = ".+") -> DataFrame:
    """Entries per component over a trailing five minutes, for jobs matching a pattern."""
    sel = select_labels(entries_from_tables(spark, tables_dir), [("job", "=~", job_pattern)])
    return count_over_time(sel, ["component"], TRAILING, EVERY)


def series_or_default(
    spark: SparkSession,
    tables_dir: str,
    job: str = DEFAULT_JOB,
    component: str = DEFAULT_COMPONENT,
    start: str = SPAN_FROM,
    end: str = SPAN_TO,
) -> DataFrame:
    """Per-stage volume plus a zero series at every step lacking an unlabelled series."""
    series = volume_per_stage_frame(entries_from_tables(spark, tables_dir), job, component)
    grid = step_grid(spark, start, end, EVERY)
    return or_default(series, grid, "stage", "entry_count")


def log_payload_frame(records: DataFrame) -> DataFrame:
    """The JSON payload after the last ' - ' of each record's first line, typed."""
    text = F.substring_index(first_line(F.col("message")), " - ", -1)
    is_obj = F.ltrim(text).startswith("{") & is_json(text)
    p = F.from_json(text, "user_id string, product_id string, amount string, status string, random_string string")
    level = F.upper(F.col("level"))
    return records.filter(is_obj).select(
        "ts_ns",
        p["user_id"].try_cast("int").alias("user_id"),
        p["product_id"].try_cast("int").alias("product_id"),
        p["amount"].try_cast("double").alias("amount"),
        p["status"].alias("status"),
        F.coalesce(p["random_string"], F.lit("N/A")).alias("random_string"),
        F.when(F.coalesce(level, F.lit("")) == "", F.lit("UNKNOWN")).otherwise(level).alias("level"),
    )


def db_log_frame(records: DataFrame, job: str) -> DataFrame:
    """Split the first message line on ' - ' into time, level and error text."""
    parts = F.split(first_line(F.col("message")), " - ")
    return records.filter(F.col("job") == job).select(
        "ts_ns",
        F.trim(F.get(parts, 0)).alias("log_time"),
        F.trim(F.get(parts, 1)).alias("level"),
        F.trim(F.get(parts, 2)).alias("error_text"),
    )


def log_payload_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed columns of the JSON payloads at the end of simulated log messages."""
    return log_payload_frame(read_table(spark, tables_dir, "app_log_records"))


def db_log_split(spark: SparkSession, tables_dir: str, job: str = "db_writer") -> DataFrame:
    """Time, level and error text of database writer log messages."""
    return db_log_frame(read_table(spark, tables_dir, "app_log_records"), job)


LOG_REPLY = "data struct<result: array<struct<values: array<array<string>>>>>"


def decode_log_replies(replies: DataFrame) -> DataFrame:
    """One row per returned entry of log-store query replies; entries whose line is not JSON are skipped.

    Replies without a readable body or without entries give no rows.
    """
    parsed = replies.select("reply_id", "job", F.explode(F.from_json(json_only(F.col("body")), LOG_REPLY)["data"]["result"]).alias("stream"))
    values = parsed.select("reply_id", "job", F.explode("stream.values").alias("pair"))
    out = values.select("reply_id", "job", F.get("pair", 0).alias("log_id"), F.get("pair", 1).alias("line"))
    return out.filter(is_json(F.col("line")))


def log_response_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of all recorded log-store replies."""
    return decode_log_replies(read_table(spark, tables_dir, "log_replies"))


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

_ENTRY_COLUMNS = """
    SELECT ts_ns, make_timestamp(ts_ns // 1000) AS ts, received_at, upper(level) AS level, job, component,
           service_name, coalesce(stage, 'unknown') AS stage,
           CASE WHEN regexp_matches(message, '- (?:INFO|WARNING|ERROR|DEBUG|CRITICAL) - ')
                THEN regexp_replace(regexp_extract(message, '- (?:INFO|WARNING|ERROR|DEBUG|CRITICAL) - ([^\\n]*)', 1),
                                    '^\\s+|\\s+$', '', 'g') END AS message
    FROM app_log_records"""

ENTRIES_SQL = """
entries AS (
    SELECT *, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text FROM (""" + _ENTRY_COLUMNS + """
    ) WHERE epoch_us(received_at) - epoch_us(ts) <= 604800000000
)"""


def trailing_counts_sql(select_from: str, by: str, count_name: str = "entry_count", range_us: int = 300_000_000, step_us: int = 60_000_000) -> str:
    """Counts per group at every step t over (t - range, t]."""
    return f"""
SELECT make_timestamp(t) AS eval_ts, {by}, count(*) AS {count_name}
FROM (
    SELECT *, unnest(range(((epoch_us(ts) + {step_us} - 1) // {step_us}) * {step_us}, epoch_us(ts) + {range_us}, {step_us})) AS t
    FROM ({select_from})
)
GROUP BY t, {by}"""


def _line_match(pattern: str) -> str:
    return " OR ".join(
        f"coalesce(regexp_matches({c}, '{pattern}'), false)" for c in ("level", "message", "ts_text", "stage")
    )


APP_LOG_PARSE_SQL = """
SELECT ts_ns, job,
       CASE WHEN regexp_matches(message, '- (?:INFO|WARNING|ERROR|DEBUG|CRITICAL) - ')
            THEN regexp_replace(regexp_extract(message, '- (?:INFO|WARNING|ERROR|DEBUG|CRITICAL) - ([^\\n]*)', 1),
                                '^\\s+|\\s+$', '', 'g') END AS text
FROM app_log_records"""

LATE_LOG_FILTER_SQL = """
SELECT * FROM app_log_records
WHERE epoch_us(received_at) - ts_ns // 1000 <= 604800000000
  AND make_timestamp(ts_ns // 1000) >= TIMESTAMP '2026-03-30 00:00:00' - INTERVAL 30 DAY"""

LOG_LABEL_SELECT_SQL = "WITH " + ENTRIES_SQL + """
SELECT ts_ns, level, job, component, service_name, stage, message FROM entries
WHERE job = 'traffic_consumer' AND regexp_full_match(coalesce(stage, ''), '.+')
  AND regexp_full_match(coalesce(level, ''), 'CRITICAL|ERROR')
  AND ts > TIMESTAMP '2026-03-02 00:00:00' AND ts <= TIMESTAMP '2026-03-31 00:00:00'"""

LOG_LINE_FILTER_SQL = "WITH " + ENTRIES_SQL + """
SELECT ts_ns, level, job, component, stage, message FROM entries WHERE """ + _line_match("(?i)error|CRITICAL")

APP_LOG_TABLE_SQL = "WITH " + ENTRIES_SQL + """
SELECT ts_ns, ts_text AS timestamp, stage, level, message FROM entries
WHERE job = 'traffic_consumer' AND component = 'api'"""

LATEST_LOGS_SQL = "WITH " + ENTRIES_SQL + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY ts_ns DESC, message ASC NULLS LAST, component ASC NULLS LAST, stage ASC NULLS LAST) AS INTEGER) AS rank,
           ts_ns, level, component, stage, message
    FROM entries WHERE job = 'traffic_consumer'
) WHERE rank <= 500"""

LABEL_VALUES_SQL = "WITH " + ENTRIES_SQL + """
SELECT DISTINCT 'job' AS label, job, CAST(NULL AS VARCHAR) AS component, job AS value FROM entries
UNION ALL SELECT DISTINCT 'component', job, component, component FROM entries
UNION ALL SELECT DISTINCT 'stage', job, component, stage FROM entries"""

COUNT_OVER_TIME_SQL = "WITH " + ENTRIES_SQL + trailing_counts_sql("SELECT * FROM entries", "job")

ERRORS_PER_STAGE_SQL = "WITH " + ENTRIES_SQL + trailing_counts_sql(
    "SELECT * FROM entries WHERE job = 'traffic_consumer' AND component = 'api' AND coalesce(stage, '') <> '' AND ("
    + _line_match("(?i)error|CRITICAL") + ")",
    "stage",
    "error_count",
)

VOLUME_PER_STAGE_SQL = "WITH " + ENTRIES_SQL + trailing_counts_sql(
    "SELECT * FROM entries WHERE job = 'traffic_consumer' AND component = 'api' AND coalesce(stage, '') <> ''", "stage"
)

ERROR_COUNT_PER_STREAM_SQL = "WITH " + ENTRIES_SQL + trailing_counts_sql(
    "SELECT * FROM entries WHERE regexp_full_match(coalesce(job, ''), 'traffic_consumer')"
    " AND regexp_full_match(coalesce(component, ''), '.+') AND regexp_full_match(coalesce(stage, ''), '.+') AND ("
    + _line_match("CRITICAL|ERROR") + ")",
    "level, job, component, service_name, stage",
    "error_count",
)

LEVEL_DISTRIBUTION_SQL = "WITH " + ENTRIES_SQL + trailing_counts_sql(
    "SELECT * FROM entries WHERE job = 'traffic_consumer' AND component = 'api' AND stage = 'tomtom_api'", "level"
)

VOLUME_PER_COMPONENT_SQL = "WITH " + ENTRIES_SQL + trailing_counts_sql(
    "SELECT * FROM entries WHERE regexp_full_match(coalesce(job, ''), '.+')", "component"
)

ERROR_PERCENTAGE_SQL = "WITH " + ENTRIES_SQL + """,
sel AS (
    SELECT * FROM entries WHERE job = 'traffic_consumer' AND component = 'api' AND stage = 'tomtom_api'
      AND ts > TIMESTAMP '2026-03-02 00:00:00' AND ts <= TIMESTAMP '2026-03-31 00:00:00'
),
agg AS (
    SELECT CAST(count(*) FILTER (WHERE level IN ('ERROR', 'CRITICAL')) AS DOUBLE) AS e, CAST(count(*) AS DOUBLE) AS n FROM sel
)
SELECT 'logs of critical/Error' AS log_type, e AS value FROM agg
UNION ALL SELECT 'Total Logs', n FROM agg
UNION ALL SELECT 'Percentage of critical/Error', CASE WHEN n = 0 THEN 0.0 ELSE e / n * 100 END FROM agg"""

SERIES_OR_DEFAULT_SQL = "WITH " + ENTRIES_SQL + """,
series AS (""" + trailing_counts_sql(
    "SELECT * FROM entries WHERE job = 'traffic_consumer' AND component = 'api' AND coalesce(stage, '') <> ''", "stage"
) + """
)
SELECT eval_ts, stage, entry_count FROM series
UNION ALL
SELECT g, CAST(NULL AS VARCHAR), 0
FROM generate_series(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-31 00:00:00', INTERVAL 1 MINUTE) s(g)"""

DB_LOG_SPLIT_SQL = """
SELECT ts_ns, trim(string_split(split_part(message, chr(10), 1), ' - ')[1]) AS log_time,
       trim(string_split(split_part(message, chr(10), 1), ' - ')[2]) AS level,
       trim(string_split(split_part(message, chr(10), 1), ' - ')[3]) AS error_text
FROM app_log_records WHERE job = 'db_writer'"""

LOG_PAYLOAD_EXTRACT_SQL = """
WITH t AS (
    SELECT ts_ns, level, string_split(split_part(message, chr(10), 1), ' - ')[-1] AS text FROM app_log_records
)
SELECT ts_ns,
       TRY_CAST(json_extract_string(text, '$.user_id') AS INTEGER) AS user_id,
       TRY_CAST(json_extract_string(text, '$.product_id') AS INTEGER) AS product_id,
       TRY_CAST(json_extract_string(text, '$.amount') AS DOUBLE) AS amount,
       json_extract_string(text, '$.status') AS status,
       coalesce(json_extract_string(text, '$.random_string'), 'N/A') AS random_string,
       CASE WHEN coalesce(upper(level), '') = '' THEN 'UNKNOWN' ELSE upper(level) END AS level
FROM t WHERE json_valid(text) AND json_type(text) = 'OBJECT'"""

APP_LOG_INGEST_SQL = "WITH " + ENTRIES_SQL + """
SELECT ts_ns, ts, level, job, component, service_name, stage, message,
       CAST(json_object('level', level, 'message', message, 'timestamp', ts_text, 'stage', stage) AS VARCHAR) AS line
FROM entries"""

LOG_PUSH_ENCODE_SQL = """
WITH e AS (""" + _ENTRY_COLUMNS + """
), l AS (
    SELECT CAST(ts_ns AS VARCHAR) AS ts_ns,
           MAP {'level': level, 'job': job, 'component': component, 'service_name': service_name, 'stage': stage} AS labels,
           json_object('level', level, 'job', job, 'component', component, 'service_name', service_name, 'stage', stage) AS labels_json,
           CAST(json_object('level', level, 'message', message, 'timestamp', strftime(ts, '%Y-%m-%d %H:%M:%S'), 'stage', stage) AS VARCHAR) AS line
    FROM e
)
SELECT ts_ns, labels, line,
       CAST(json_object('streams', json_array(json_object('stream', labels_json, 'values', json_array(json_array(ts_ns, line))))) AS VARCHAR) AS payload
FROM l"""
