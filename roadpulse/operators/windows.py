"""Time-series operators over log entries: trailing counts, grids and top-k.

``count_over_time`` evaluates, at every whole multiple ``t`` of ``step`` since
the epoch, the number of entries with time in ``(t - range, t]`` per label
group, emitting only non-zero counts. Entries are first counted per step and group,
with partial aggregation, so a hot label group costs one partial row per task
and step; only these counts are then copied into the windows they belong to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_US = {"microsecond": 1, "millisecond": 1000, "second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def duration_us(text: str) -> int:
    """Microseconds in a duration such as '5 minutes' or '15 minutes'."""
    n, unit = text.split()
    unit = unit.lower().rstrip("s")
    return int(n) * _US[unit]


def step_end(ts: Column, step: str) -> Column:
    """The end of the step that a time lies in; steps include their end."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us + F.pmod(-us, F.lit(duration_us(step))))


def trailing_sums(
    counts: DataFrame, by: Sequence[str], range_: str, step: str, ts: str = "eval_ts", name: str = "entry_count"
) -> DataFrame:
    """Counts per step (``ts``, ``name`` and the groups ``by``) added up over the trailing ``range_`` at every step.

    ``range_`` is a whole number of steps.
    """
    r, s = duration_us(range_), duration_us(step)
    if r % s:
        raise ValueError(f"{range_} is no whole number of steps of {step}")
    later = F.transform(
        F.sequence(F.lit(0), F.lit(r // s - 1)), lambda k: F.timestamp_micros(F.unix_micros(F.col(ts)) + k * F.lit(s))
    )
    copied = counts.select(F.explode(later).alias("eval_ts"), *by, F.col(name).alias("_n"))
    return copied.groupBy("eval_ts", *by).agg(F.sum("_n").alias(name))


def count_over_time(
    entries: DataFrame,
    by: Sequence[str],
    range_: str,
    step: str,
    ts: str = "ts",
    name: str = "entry_count",
) -> DataFrame:
    """Entries per group in the trailing ``range_`` at every ``step``; zero counts absent."""
    end = step_end(F.col(ts), step).alias("eval_ts")
    counts = entries.where(F.col(ts).isNotNull()).groupBy(end, *by).agg(F.count(F.lit(1)).alias(name))
    return counts if range_ == step else trailing_sums(counts, by, range_, step, name=name)


def step_grid(spark, start: str, end: str, step: str) -> DataFrame:
    """Every whole ``step`` from ``start`` to ``end`` inclusive, as ``eval_ts``.

    Generated with ``range`` so the grid is distributed, never built on the driver.
    """
    s = duration_us(step)
    lo = spark.sql(f"SELECT unix_micros(timestamp'{start}') AS a, unix_micros(timestamp'{end}') AS b").first()
    first = -(-lo.a // s) * s
    last = (lo.b // s) * s
    n = max(0, (last - first) // s + 1)
    return spark.range(0, n).select(F.timestamp_micros(F.lit(first) + F.col("id") * F.lit(s)).alias("eval_ts"))


def top_k_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    tie_cols: Sequence[str],
    salt_buckets: int = 32,
) -> DataFrame:
    """The ``k`` first rows of each group by ``order``, with ``rank`` from 1.

    Two rounds keep any one group from landing whole in a task: first the top
    ``k`` within each (group, hash bucket of ``tie_cols``), then the top ``k``
    among at most ``salt_buckets * k`` candidates per group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in tie_cols]), F.lit(salt_buckets))
    salted = rows.withColumn("_salt", salt)
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).filter(F.col("_r") <= k)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return final.filter(F.col("rank") <= k).drop("_salt", "_r").withColumn("rank", F.col("rank").cast("int"))


def last_and_sum(series: DataFrame, by: Sequence[str], value: str, ts: str = "eval_ts") -> DataFrame:
    """Per series: the value at its latest time and the sum over all its times."""
    return series.groupBy(*by).agg(
        F.max_by(F.col(value), F.col(ts)).alias("last_value"),
        F.sum(F.col(value)).alias("sum_value"),
    )


def band(value: Column, thresholds: Sequence[tuple[float, str]], base: str) -> Column:
    """Gauge band of a value: ``base`` below the first threshold, else the last one reached."""
    out = F.lit(base)
    for limit, name in thresholds:
        out = F.when(value >= F.lit(limit), F.lit(name)).otherwise(out)
    return out
