"""Connected components of a graph of any size, by repeated re-pointing of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.shared import keep


def _point_to_least(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Replace each node's edges by edges to the least of its neighbours and itself.

    With ``only_smaller`` a node looks at smaller neighbours and brings itself along, else it passes
    its larger neighbours on; alternating the two ends in stars around each component's least node."""
    if only_smaller:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        around = edges.union(edges.select("b", "a"))
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = around.join(least, "a")
    if only_smaller:
        found = moved.select("b", "least").union(least.select("a", "least"))
    else:
        found = moved.where("b > a").select("b", "least")
    return found.toDF("a", "b").where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from every node that has an edge (a, b): columns node and component."""
    now, state = keep(edges.select("a", "b").where("a != b").distinct()), None
    while True:
        now = keep(_point_to_least(_point_to_least(now, False), True))
        # Edges come in no order: their number and the sum of their hashes tell whether any moved.
        reached = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if reached == state:
            break
        state = reached
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
