"""Reset streaks: failures since the last success, as a two-level parallel scan.

Per group (for example one service on one day), calls are ordered by
(time, id). A success resets the streak to 0 and a failure adds 1. A single
window over the whole group would sort it in one task, and one service-day
may hold a large share of all calls. So the scan runs in two levels:

1. within (group, bucket), where a bucket is a short time slice, running
   counts give each call its streak *since the bucket start or its last
   success*;
2. one summary row per bucket (successes seen, failures after its last
   success, failures in total) is scanned per group, giving each bucket the
   streak carried in from earlier buckets;
3. each call adds the carry when no success precedes it in its bucket.

The bucket summaries are small (at most one row per bucket), and the call
rows are shuffled once, on (group, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_US = 1_000_000


def reset_streaks(
    calls: DataFrame,
    group: Sequence[str],
    ts: str,
    tie: str,
    ok: str,
    bucket_us: int = BUCKET_US,
) -> tuple[DataFrame, DataFrame]:
    """(calls with ``failures`` after each call, bucket summaries with ``streak_after``)."""
    g = list(group)
    b = calls.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_us)).cast("bigint"))
    w = Window.partitionBy(*g, "_bucket").orderBy(F.col(ts), F.col(tie)).rowsBetween(Window.unboundedPreceding, 0)
    okc = F.col(ok)
    rows = (
        b.withColumn("_s", F.sum(F.when(okc, 1).otherwise(0)).over(w))
        .withColumn("_f", F.sum(F.when(okc, 0).otherwise(1)).over(w))
        .withColumn("_fl", F.max(F.when(okc, F.col("_f"))).over(w))
    )
    rows = rows.withColumn("_since", F.col("_f") - F.coalesce(F.col("_fl"), F.lit(0)))

    buckets = rows.groupBy(*g, "_bucket").agg(
        F.max(F.when(okc, 1).otherwise(0)).alias("_has_ok"),
        F.sum(F.when(okc, 0).otherwise(1)).alias("_fail_total"),
        F.max_by(F.col("_since"), F.struct(F.col(ts), F.col(tie))).alias("_fail_after_last"),
        F.sum(F.when(okc, 1).otherwise(0)).alias("_ok_count"),
    )
    wb = Window.partitionBy(*g).orderBy("_bucket")
    upto = wb.rowsBetween(Window.unboundedPreceding, 0)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    c_incl = F.sum("_fail_total").over(upto)
    gval = F.when(F.col("_has_ok") == 1, F.col("_fail_after_last") - F.col("_C"))
    buckets = (
        buckets.withColumn("_C", c_incl)
        .withColumn("_g", gval)
        .withColumn("_C_prev", F.coalesce(F.sum("_fail_total").over(before), F.lit(0)))
        .withColumn("_g_prev", F.last("_g", ignorenulls=True).over(before))
        .withColumn("_g_upto", F.last("_g", ignorenulls=True).over(upto))
    )
    buckets = buckets.select(
        *g,
        "_bucket",
        "_ok_count",
        (F.col("_C_prev") + F.coalesce(F.col("_g_prev"), F.lit(0))).alias("_carry"),
        (F.col("_C") + F.coalesce(F.col("_g_upto"), F.lit(0))).cast("bigint").alias("streak_after"),
    )
    out = rows.join(buckets.select(*g, "_bucket", "_carry"), [*g, "_bucket"], "inner")
    failures = F.col("_since") + F.when(F.col("_s") == 0, F.col("_carry")).otherwise(F.lit(0))
    calls_out = out.withColumn("failures", failures.cast("bigint")).drop("_bucket", "_s", "_f", "_fl", "_since", "_carry")
    return calls_out, buckets


def last_streak(buckets: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: successes and the streak after its last call."""
    return buckets.groupBy(*group).agg(
        F.sum("_ok_count").cast("bigint").alias("count"),
        F.max_by(F.col("streak_after"), F.col("_bucket")).alias("failures"),
    )
