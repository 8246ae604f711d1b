"""The log dashboard, answered from stored counts.

A log store keeps the entries once, and beside them how many there are per
minute, label set and error mention. Every panel adds up these counts, so a
dashboard opened for another job, stage or time range reads neither the raw records
nor, unless the range starts or ends within a minute, the entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.logs import LINE_TIME_FORMAT
from roadpulse.operators.windows import duration_us, step_end, trailing_sums
from roadpulse.plans.app_logs import (
    DEFAULT_COMPONENT,
    DEFAULT_JOB,
    DEFAULT_STAGE,
    ENTRIES_SQL,
    EVERY,
    SPAN_FROM,
    SPAN_TO,
    TRAILING,
    entries_from_tables,
    in_span,
    line_matches,
    read_logs,
    write_logs,
)
from roadpulse.session import job_folder, use_utc

ANY_ERROR = "(?i)error|CRITICAL"
UPPER_ERROR = "CRITICAL|ERROR"
ERROR_LEVELS = ("ERROR", "CRITICAL")

_COUNTS = (
    "minute timestamp, component string, stage string, level string, mentions_error boolean, has_error_word boolean,"
    " n bigint, date date, job string"
)
_MINUTE = timedelta(microseconds=duration_us(EVERY))


@dataclass(frozen=True)
class LogStore:
    """A folder with the ``logs`` entries and their ``minutes`` counts, both partitioned by date and job."""

    folder: str

    def add(self, entries: DataFrame) -> None:
        """Store new entries (see ``app_entries``), each of them once.

        Counts of a minute may come in several rows, so late entries are simply added.
        """
        write_logs(entries, f"{self.folder}/logs")
        minute_counts(entries).write.mode("append").partitionBy("date", "job").parquet(f"{self.folder}/minutes")

    def entries(self, spark: SparkSession) -> DataFrame:
        return read_logs(spark, f"{self.folder}/logs")

    def minutes(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_COUNTS).parquet(f"{self.folder}/minutes")


def minute_counts(entries: DataFrame) -> DataFrame:
    """Entries per minute (named by its end, which it includes), labels and kinds of error mention in their line."""
    values = [F.col("level"), F.col("message"), F.date_format("ts", LINE_TIME_FORMAT), F.col("stage")]
    return (
        entries.groupBy(
            step_end(F.col("ts"), EVERY).alias("minute"), "job", "component", "stage", "level",
            line_matches(ANY_ERROR, values).alias("mentions_error"),
            line_matches(UPPER_ERROR, values).alias("has_error_word"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("date", F.to_date("minute"))
    )


def _utc(time: str | datetime) -> datetime:
    time = datetime.fromisoformat(time) if isinstance(time, str) else time
    return time.replace(tzinfo=UTC) if time.tzinfo is None else time.astimezone(UTC)


def _in_minutes(counts: DataFrame, after: datetime, until: datetime) -> DataFrame:
    """Counts of minutes that end in (after, until]; other dates' files aren't read."""
    dates = F.col("date").between(F.lit(after.date()), F.lit(until.date()))
    return counts.where(dates & (F.col("minute") > F.lit(after)) & (F.col("minute") <= F.lit(until)))


def _panel(name: str, series: str, condition: Column) -> Column:
    return F.when(condition, F.struct(F.lit(name).alias("panel"), F.col(series).alias("series")))


def trailing_panels(counts: DataFrame, job: str, component: str, stage: str) -> DataFrame:
    """The five panels of trailing five-minute counts: panel, series, eval_ts, value."""
    of_component = F.col("component") == component
    has_stage = of_component & (F.coalesce("stage", F.lit("")) != "")
    of_stage = of_component & (F.col("stage") == stage)
    panels = F.array(
        _panel("stage_errors", "stage", has_stage & F.col("mentions_error")),
        _panel("stage_volume", "stage", has_stage),
        _panel("levels", "level", of_stage),
        _panel("error_lines", "level", of_stage & F.col("has_error_word")),
        _panel("components", "component", F.lit(True)),
    )
    shown = counts.where(F.col("job") == job).select("minute", "n", F.explode(F.array_compact(panels)).alias("p"))
    sums = trailing_sums(shown.select("minute", "n", "p.*"), ["panel", "series"], TRAILING, EVERY, "minute", "n")
    return sums.select("panel", "series", "eval_ts", F.col("n").cast("double").alias("value"))


def _error_percentage(
    spark: SparkSession, store: LogStore, labels: dict[str, str], after: datetime, until: datetime
) -> DataFrame:
    """The share of entries in (after, until] with an error level: whole minutes from the counts, the rest from the entries."""
    chosen = F.lit(True)
    for label, value in labels.items():
        chosen = chosen & (F.col(label) == value)
    day = datetime(1970, 1, 1, tzinfo=UTC)
    first, last = after + (day - after) % _MINUTE, until - (until - day) % _MINUTE
    counted = _in_minutes(store.minutes(spark), first, last).where(chosen).select("level", "n")
    if (first, last) != (after, until):
        ends = (F.col("ts") <= F.lit(first)) | (F.col("ts") > F.lit(last))
        entries = in_span(store.entries(spark), after, until).where(chosen & ends)
        counted = counted.union(entries.select("level", F.lit(1).cast("bigint")))
    errors = F.sum(F.when(F.col("level").isin(*ERROR_LEVELS), F.col("n")).otherwise(0))
    share = F.coalesce(F.try_divide(errors * F.lit(100.0), F.sum("n")), F.lit(0.0))
    return counted.agg(share.alias("value")).select(
        F.lit("error_percentage").alias("panel"), F.lit("all").alias("series"), F.lit(until).alias("eval_ts"), "value"
    )


def dashboard(
    spark: SparkSession, store: LogStore, job: str, component: str, stage: str, after: str | datetime, until: str | datetime
) -> DataFrame:
    """All panels for every whole minute in (after, until] (UTC): panel, series, eval_ts and value.

    ``stage_errors`` and ``stage_volume`` count the component's lines per stage, those that mention an
    error and all; ``levels`` and ``error_lines`` the stage's lines per level, all and those with an upper-case
    ERROR or CRITICAL; ``components`` the job's lines per component. Each value covers the
    five minutes up to its time; zero gives no row. ``error_percentage`` is one row for the whole range, 0 without
    entries.
    """
    use_utc(spark)
    after, until = _utc(after), _utc(until)
    reach = timedelta(microseconds=duration_us(TRAILING)) - _MINUTE
    counts = _in_minutes(store.minutes(spark), after - reach, until)
    panels = in_span(trailing_panels(counts, job, component, stage), after, until, ts="eval_ts")
    labels = {"job": job, "component": component, "stage": stage}
    return panels.unionByName(_error_percentage(spark, store, labels, after, until))


def log_dashboard(
    spark: SparkSession,
    tables_dir: str,
    job: str = DEFAULT_JOB,
    component: str = DEFAULT_COMPONENT,
    stage: str = DEFAULT_STAGE,
    after: str = SPAN_FROM,
    until: str = SPAN_TO,
) -> DataFrame:
    """Store all application records once and fill the dashboard from the store."""
    use_utc(spark)
    store = LogStore(job_folder(spark, "log-store"))
    store.add(entries_from_tables(spark, tables_dir))
    return dashboard(spark, store, job, component, stage, after, until)


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

LOG_DASHBOARD_SQL = "WITH " + ENTRIES_SQL + """,
lines AS (
    SELECT *, concat_ws(chr(1), level, message, ts_text, stage) AS line FROM entries WHERE job = 'traffic_consumer'
),
shown AS (
    SELECT 'stage_errors' AS panel, stage AS series, ts FROM lines
    WHERE component = 'api' AND stage <> '' AND regexp_matches(line, '(?i)error|CRITICAL')
    UNION ALL SELECT 'stage_volume', stage, ts FROM lines WHERE component = 'api' AND stage <> ''
    UNION ALL SELECT 'levels', level, ts FROM lines WHERE component = 'api' AND stage = 'tomtom_api'
    UNION ALL SELECT 'error_lines', level, ts FROM lines
    WHERE component = 'api' AND stage = 'tomtom_api' AND regexp_matches(line, 'ERROR|CRITICAL')
    UNION ALL SELECT 'components', component, ts FROM lines
),
steps AS (
    SELECT panel, series, ts, unnest(generate_series(date_trunc('minute', ts), ts + INTERVAL 5 MINUTE, INTERVAL 1 MINUTE)) AS t
    FROM shown
)
SELECT panel, series, t AS eval_ts, CAST(count(*) AS DOUBLE) AS value FROM steps
WHERE ts > t - INTERVAL 5 MINUTE AND ts <= t
  AND t > TIMESTAMP '2026-03-02 00:00:00' AND t <= TIMESTAMP '2026-03-31 00:00:00'
GROUP BY ALL
UNION ALL
SELECT 'error_percentage', 'all', TIMESTAMP '2026-03-31 00:00:00',
       coalesce(100.0 * count(*) FILTER (WHERE level IN ('ERROR', 'CRITICAL')) / nullif(count(*), 0), 0)
FROM lines WHERE component = 'api' AND stage = 'tomtom_api'
  AND ts > TIMESTAMP '2026-03-02 00:00:00' AND ts <= TIMESTAMP '2026-03-31 00:00:00'"""
