"""Column functions for application and scheduler task logs.

Patterns use Java regular expressions. ``(?d)`` makes ``\\n`` the only line
terminator (so ``.`` also matches a carriage return, as a message line
extends to the next line feed) and numbered groups replace named ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Levels recognised by the application log format.
APP_LEVELS = ("INFO", "WARNING", "ERROR", "DEBUG", "CRITICAL")

# First '- LEVEL - ' marker of a formatted record; group 1 is the rest of that line.
APP_MARKER = r"(?d)- (?:INFO|WARNING|ERROR|DEBUG|CRITICAL) - (.*)"

TASK_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

# Log time format inside JSON lines, in UTC.
LINE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Unicode white space as a string strip removes it, for trimming message text.
_SPACE = r"[\s\x1c-\x1f]"

UNKNOWN_STAGE = "unknown"
TASK_JOB = "airflow"

# Entries arriving later than this after their own time are rejected.
MAX_LATENESS = "168 hours"
MAX_LATENESS_US = 168 * 3600 * 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), rf"(?U)^{_SPACE}+|{_SPACE}+$", "")


def first_line(c) -> Column:
    """Text up to (not including) the first line feed."""
    return F.substring_index(_col(c), "\n", 1)


def message_text(message, spaced: bool = False) -> Column:
    """Stripped text after the first level marker, to the end of that line; null without one.

    With ``spaced`` a marker counts only after a space, so a hyphen that ends a word starts none.
    """
    m = _col(message)
    marker = APP_MARKER.replace("- (?:", " - (?:", 1) if spaced else APP_MARKER
    return F.when(m.rlike(marker), strip_space(F.regexp_extract(m, marker, 1)))


def ns_to_ts(ts_ns) -> Column:
    """Epoch nanoseconds to a UTC microsecond timestamp (truncating)."""
    exact = F.floor(_col(ts_ns).cast("decimal(20,0)") / F.lit(1000))
    return F.timestamp_micros(exact.cast("bigint"))


def arrived_in_time(received_at, ts) -> Column:
    """True when the entry arrived at most 168 hours after its own time."""
    return (F.unix_micros(_col(received_at)) - F.unix_micros(_col(ts))) <= F.lit(MAX_LATENESS_US)


def json_line(level: Column, message: Column, ts: Column, stage: Column) -> Column:
    """The stored JSON line: level, message, timestamp (UTC text) and stage; nulls kept."""
    return F.to_json(
        F.struct(
            level.alias("level"),
            message.alias("message"),
            F.date_format(ts, LINE_TIME_FORMAT).alias("timestamp"),
            stage.alias("stage"),
        ),
        {"ignoreNullFields": "false"},
    )


def line_values(line) -> Column:
    """The four values of a JSON line as a struct of strings."""
    return F.from_json(
        _col(line), "level string, message string, timestamp string, stage string"
    )


def _cut(text: Column, separator: str) -> tuple[Column, Column]:
    """Text before and after the first separator; the latter is null without one."""
    at = F.instr(text, separator)
    return F.substring_index(text, separator, 1), F.when(at > 0, F.substring(text, at + len(separator), F.length(text)))


def _digits(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]+\z"), text)


def task_line_parts(line) -> Column:
    """struct(ts, log_level, message) of a task log line '[TIME] {place} LEVEL - message'.

    Any other line is a message as a whole, without time and level.
    """
    ln = _col(line)
    time, rest = _cut(ln, "] {")
    _, rest = _cut(rest, "}")
    level, message = _cut(rest, " - ")
    ts = F.when(time.startswith("["), F.try_to_timestamp(F.substring(time, F.lit(2), F.length(time)), F.lit(TASK_TIME_FORMAT)))
    matched = ts.isNotNull() & level.rlike(r"\A [A-Z]+\z") & message.isNotNull()
    return F.struct(
        F.when(matched, ts).alias("ts"),
        F.when(matched, F.ltrim(level)).alias("log_level"),
        F.when(matched, message).otherwise(ln).alias("message"),
    )


def task_path_parts(path) -> Column:
    """struct(dag_id, run_id, task_id, map_index, attempt) of a task log path; all null if it isn't one.

    The folders are named key=value: dag_id, run_id, task_id and, for mapped
    tasks, map_index. The file is named attempt=NUMBER.log. Other folders may
    stand before them.
    """

    def read(folders: Column) -> Column:
        def value(at: Column, key: str) -> Column:
            folder = F.get(folders, at)
            return F.when(folder.startswith(f"{key}="), F.nullif(_cut(folder, "=")[1], F.lit("")))

        def from_dag(at: Column) -> Column:
            map_index = _digits(value(at + 3, "map_index"))
            number, ending = _cut(value(F.when(map_index.isNull(), at + 3).otherwise(at + 4), "attempt"), ".log")
            return F.struct(
                F.nullif(_cut(F.get(folders, at), "dag_id=")[1], F.lit("")).alias("dag_id"),
                value(at + 1, "run_id").alias("run_id"),
                value(at + 2, "task_id").alias("task_id"),
                map_index.alias("map_index"),
                F.when(ending.isNotNull(), _digits(number)).alias("attempt"),
            )

        needed = ("dag_id", "run_id", "task_id", "attempt")
        found = F.transform(F.sequence(F.lit(0), F.size(folders) - 1), from_dag)
        return F.get(F.filter(found, lambda p: ~F.exists(F.array(*[p[k] for k in needed]), lambda v: v.isNull())), F.lit(0))

    parts = F.transform(F.array(F.split(_col(path), "/")), lambda folders: F.when(folders.isNotNull(), read(folders)))[0]
    return F.struct(*[parts[k].alias(k) for k in ("dag_id", "run_id", "task_id", "map_index", "attempt")])


def whole_match(value: Column, pattern: str) -> Column:
    """Label regex match of the whole value, a missing label counting as ''."""
    return F.coalesce(value, F.lit("")).rlike(rf"\A(?:{pattern})\z")
