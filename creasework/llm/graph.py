"""Connected components by repeated contraction, entirely in joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasework.llm.work import saved


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Map each node of ``links`` (columns a, b) to its component's root: columns node, root.

    Every pass sends each node to its smallest neighbour and keeps only the links between
    different targets, so with node keys that are hashes (no long ordered chains) the graph
    shrinks by a constant factor a pass. No pass holds more than the links.
    """
    edges = saved(links.where(F.col(a) != F.col(b)).select(F.col(a).alias("x"), F.col(b).alias("y")).distinct())
    steps = []
    while not edges.isEmpty():
        both = edges.union(edges.select("y", "x"))
        target = saved(both.groupBy("x").agg(F.min("y").alias("y"))
                       .select(F.col("x").alias("node"), F.least("x", "y").alias("root")))
        steps.append(target)
        ends = (edges.join(target.select(F.col("node").alias("x"), F.col("root").alias("rx")), "x")
                .join(target.select(F.col("node").alias("y"), F.col("root").alias("ry")), "y"))
        edges = saved(ends.where("rx != ry").select(F.col("rx").alias("x"), F.col("ry").alias("y")).distinct())
    if not steps:
        return edges.select(F.col("x").alias("node"), F.col("y").alias("root"))
    roots = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return saved(roots)
