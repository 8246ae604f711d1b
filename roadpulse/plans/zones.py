"""Zones of severe congestion: places close to each other, across roads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.geo import earth_position, exact_geodesic_m
from roadpulse.operators.components import connected_components
from roadpulse.operators.spatial import cube, cube_steps
from roadpulse.plans.readings import SEVERE, congestion
from roadpulse.session import saved, use_utc
from roadpulse.sources.tables import read_table

NEAR_M = 500.0


def severe_places(history: DataFrame) -> DataFrame:
    """Distinct places with severe readings, and at how many times: latitude, longitude, reading_count."""
    severe = congestion(F.col("current_speed"), F.col("free_flow_speed")) == SEVERE
    found = history.where(severe & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    times = found.select("latitude", "longitude", "recorded_at").distinct()
    return times.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("reading_count"))


def _near(near_m: float) -> Column:
    return exact_geodesic_m("a_place.latitude", "a_place.longitude", "b_place.latitude", "b_place.longitude") <= near_m


def group_places(places: DataFrame, near_m: float = NEAR_M) -> DataFrame:
    """Adds ``zone``: places at most ``near_m`` apart share one, and so do chains of such places.

    Space is cut into cubes so small that all places of one cube are near each other. Cubes are linked
    first where one place of each is near. Only cubes that are still in different zones
    then have all their places compared, so busy areas never form all pairs. Tables of
    places and cubes are merged, never broadcast, so the driver holds none of them.
    """
    side = near_m / 3**0.5
    placed = saved(places.withColumn("_cell", cube(earth_position("latitude", "longitude"), side)), "places")
    place = F.struct("latitude", "longitude")
    cells = saved(placed.groupBy(F.col("_cell").alias("a")).agg(F.min(place).alias("a_place")), "cubes")
    # near places are at most two cubes apart; of each two opposite steps one finds the pair
    steps = F.array(*(F.lit(s) for s in cube_steps(2) if s > 0))
    around = cells.select("*", F.explode(steps).alias("_step"))
    pairs = saved(
        around.withColumn("b", F.col("a") + F.col("_step")).drop("_step")
        .join(cells.select(F.col("a").alias("b"), F.col("a_place").alias("b_place")).hint("merge"), "b")
        .select("a", "b", _near(near_m).alias("near")),
        "cube-pairs",
    )
    nodes, links = cells.select(F.col("a").alias("id")), pairs.where("near").select("a", "b")
    known = connected_components(nodes, links)
    apart = (
        pairs.where("not near").select("a", "b")
        .join(known.select(F.col("id").alias("a"), F.col("component").alias("a_zone")).hint("merge"), "a")
        .join(known.select(F.col("id").alias("b"), F.col("component").alias("b_zone")).hint("merge"), "b")
        .where("a_zone != b_zone")
    )
    compared = (
        apart.join(placed.select(F.col("_cell").alias("a"), place.alias("a_place")).hint("merge"), "a")
        .join(placed.select(F.col("_cell").alias("b"), place.alias("b_place")).hint("merge"), "b")
        .where(_near(near_m))
        .select(F.col("a_zone").alias("a"), F.col("b_zone").alias("b"))
        .distinct()
    )
    # zones that a pair of places joins are the nodes of a second, smaller graph
    merged = connected_components(known.select(F.col("component").alias("id")).distinct(), compared)
    renamed = merged.select(F.col("id").alias("component"), F.col("component").alias("zone"))
    zones = known.join(renamed.hint("merge"), "component")
    return placed.join(zones.select(F.col("id").alias("_cell"), "zone").hint("merge"), "_cell").drop("_cell")


def congestion_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every severely congested place of the traffic history with its zone, named by its first place, and the zone's size."""
    use_utc(spark)
    places = group_places(severe_places(read_table(spark, tables_dir, "traffic_history")))
    zones = places.groupBy("zone").agg(
        F.min(F.struct("latitude", "longitude")).alias("first"), F.count(F.lit(1)).alias("zone_places")
    )
    return places.join(zones.hint("merge"), "zone").select(
        "latitude", "longitude", "reading_count", F.col("first.latitude").alias("zone_lat"),
        F.col("first.longitude").alias("zone_lon"), "zone_places",
    )
