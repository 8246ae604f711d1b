"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import saved


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each node's component: id and component, the smallest id that links lead to.

    ``nodes`` has distinct ids, ``links`` pairs (a, b) of them. In each round a node takes the
    smallest component among its neighbours, and then that component's own one, so
    a chain of n links takes about log n rounds. Every round is stored and read again:
    checkpoints hand on Spark's estimate of their size, which joins multiply until its
    digits fill the driver. Joins are merges, so the driver holds no rows either.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "link-ends")
    labels = saved(nodes.select("id", F.col("id").alias("component")), "components")
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "b").hint("merge"), "b").groupBy("a").agg(F.min("component").alias("near"))
        )
        taken = labels.join(near.withColumnRenamed("a", "id").hint("merge"), "id", "left").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("new")
        )
        onward = labels.select(F.col("id").alias("new"), F.col("component").alias("further"))
        nearest = taken.join(onward.hint("merge"), "new").select("id", "old", F.least("new", "further").alias("component"))
        moved = saved(nearest, "components")
        labels = moved.select("id", "component")
        if moved.where("component < old").isEmpty():
            return labels
