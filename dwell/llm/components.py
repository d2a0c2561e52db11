"""Connected components of a stored edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for the ends of edges (a, b): the smallest id that each reaches.

    Every id takes the smallest component among its neighbours, and then that
    component's own, which halves long chains; repeated until nothing changes.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stage(edges.where("a <> b").select(F.inline(ways)).distinct(), "edges")
    found = stage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("component")), "components")
    while True:
        offered = both.join(found.withColumnRenamed("id", "b"), "b").select(F.col("a").alias("id"), "component")
        lowest = offered.union(found).groupBy("id").agg(F.min("component").alias("component"))
        next_up = found.select(F.col("id").alias("component"), F.col("component").alias("further"))
        moved = lowest.join(next_up, "component").select("id", F.least("component", "further").alias("component"))
        previous, found = found, stage(moved, "components")
        changed = found.join(previous.withColumnRenamed("component", "before"), "id").where("component <> before")
        if changed.isEmpty():
            return found
