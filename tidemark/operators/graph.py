"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for the ends of edges ``a``, ``b``.

    Each round points every node at its smallest neighbour, follows these pointers to
    their ends in doubling steps and contracts the edges, until no edge connects two
    groups.  So long chains take few steps too, and node ids never leave the executors.
    """
    left = written(edges.where("a IS NOT NULL AND b IS NOT NULL").distinct())
    found = None
    while True:
        near = left.unionByName(left.selectExpr("b AS a", "a AS b")).groupBy("a").agg(F.min("b").alias("b"))
        step, moving = near.select(F.col("a").alias("node"), F.least("a", "b").alias("top")), True
        while moving:
            further = step.select(F.col("node").alias("top"), F.col("top").alias("next"))
            jumped = written(step.join(further, "top").select("node", "top", "next"))
            step = jumped.select("node", F.col("next").alias("top"))
            moving = not jumped.where("next <> top").isEmpty()
        if found is None:
            found = step.withColumnRenamed("top", "component")
        else:
            found = (found.join(step.withColumnRenamed("node", "component"), "component", "left")
                     .select("node", F.coalesce("top", "component").alias("component")))
        found = written(found)
        at = lambda end: step.select(F.col("node").alias(end), F.col("top").alias(f"{end}_top"))
        left = written(left.join(at("a"), "a").join(at("b"), "b").where("a_top <> b_top")
                       .select(F.col("a_top").alias("a"), F.col("b_top").alias("b")).distinct())
        if left.isEmpty():
            return found
