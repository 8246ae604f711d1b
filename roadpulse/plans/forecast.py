"""Speed forecasts per road and hour from the traffic history.

Roads slow down at the same hours of the local day, on working days more than at
weekends, but each has a speed of its own. So a forecast is a road's level
times the share of it that roads everywhere reach at that local hour. Both are medians,
which blocked roads and odd readings hardly move. A road seen only a few times still gets the
whole daily course.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import checkpoint_root, use_utc
from roadpulse.sources.tables import read_table

HOURS = 168
CUTOFF = "2026-03-23 00:00:00"
#: Levels and shares depend on each other and settle after a few passes.
PASSES = 3

_SLOT = ("local_hour", "weekend")


def hourly_speeds(history: DataFrame) -> DataFrame:
    """road_id, hour_start and the mean speed of the road's readings in that hour."""
    known = history.where(F.col("road_id").isNotNull() & F.col("current_speed").isNotNull())
    return known.groupBy("road_id", F.date_trunc("hour", "recorded_at").alias("hour_start")).agg(
        F.avg("current_speed").alias("speed")
    )


def _slots(hours: DataFrame, roads: DataFrame) -> DataFrame:
    """Adds the hour of the day by the sun and whether it is a weekend there."""
    places = roads.select("road_id", F.round(F.coalesce("start_lon", F.lit(0.0)) / 15).cast("int").alias("_east"))
    local = F.col("hour_start") + F.make_dt_interval(hours=F.col("_east"))
    return (
        hours.join(places, "road_id")
        .withColumn("local_hour", F.hour(local))
        .withColumn("weekend", F.weekday(local) >= 5)
        .drop("_east")
    )


def _median(value: Column, digits: int) -> Column:
    """Exact median; rounded values are few, so it is found from their counts."""
    return F.median(F.round(value, digits))


def fit(speeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each road's level and each slot's share, from hourly speeds with their slots."""
    checkpoint_root(speeds.sparkSession)
    speeds = speeds.checkpoint()
    levels = speeds.groupBy("road_id").agg(_median(F.col("speed"), 1).alias("level"))
    for _ in range(PASSES):
        ratio = F.try_divide(F.col("speed"), F.col("level"))
        shares = speeds.join(levels, "road_id").groupBy(*_SLOT).agg(_median(ratio, 3).alias("share")).checkpoint()
        level = _median(F.try_divide(F.col("speed"), F.col("share")), 1)
        # a road that was only seen at hours when all traffic stands has no level from them
        levels = speeds.join(shares, [*_SLOT]).groupBy("road_id").agg(
            F.coalesce(level, _median(F.col("speed"), 1)).alias("level")
        ).checkpoint()
    return levels, shares


def forecast(history: DataFrame, roads: DataFrame, cutoff: str) -> DataFrame:
    """road_id, hour_start and predicted_speed for each road and each of the HOURS from ``cutoff`` (a whole hour, UTC).

    Only readings before ``cutoff`` count. Roads without any get the median road's level,
    and 0 if no road has readings.
    """
    start = F.to_timestamp(F.lit(cutoff))
    speeds = hourly_speeds(history.where(F.col("recorded_at") < start))
    levels, shares = fit(_slots(speeds, roads))
    typical = levels.agg(_median(F.col("level"), 1)).first()[0] or 0.0
    hour = F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("_hour")
    ahead = roads.select("road_id", hour).withColumn("hour_start", start + F.make_dt_interval(hours=F.col("_hour")))
    predicted = F.coalesce("level", F.lit(typical)) * F.coalesce("share", F.lit(1.0))
    return (
        _slots(ahead.drop("_hour"), roads)
        .join(levels, "road_id", "left")
        .join(shares, [*_SLOT], "left")
        .select("road_id", "hour_start", predicted.alias("predicted_speed"))
    )


def speed_forecast(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The coming week's speeds of all catalogued roads."""
    use_utc(spark)
    return forecast(read_table(spark, tables_dir, "traffic_history"), read_table(spark, tables_dir, "roads"), cutoff)


def speed_forecast_error(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """How far the forecast is off on the week after ``cutoff``, next to always predicting each road's median.

    One row: hours (road and hour pairs that have readings, of roads that also had some before), and the mean absolute
    errors forecast_error and median_error.
    """
    use_utc(spark)
    history = read_table(spark, tables_dir, "traffic_history")
    start = F.to_timestamp(F.lit(cutoff))
    speeds = hourly_speeds(history)
    medians = speeds.where(F.col("hour_start") < start).groupBy("road_id").agg(F.median("speed").alias("median"))
    return (
        speeds.join(speed_forecast(spark, tables_dir, cutoff), ["road_id", "hour_start"])
        .join(medians, "road_id")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.avg(F.abs(F.col("speed") - F.col("predicted_speed"))).alias("forecast_error"),
            F.avg(F.abs(F.col("speed") - F.col("median"))).alias("median_error"),
        )
    )
