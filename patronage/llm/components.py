"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.steps import joined
from patronage.plans.workspace import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected with) for every node that has a link.

    Star contraction: every node hands its larger neighbours, then its smaller
    ones, to the smallest it knows, until only stars are left. A pass takes
    one aggregation and one join, and the number of passes grows with the
    logarithm of the longest path, so a huge component is never gathered in one task.
    """
    edges = written(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "components"
    )
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = written(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "components")
        larger = joined(both, smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = written(larger, "components")
        smallest = written(larger.groupBy("u").agg(F.min("v").alias("m")), "components")
        moved = joined(larger, smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = written(moved.distinct(), "components")
        edges = written(smallest.select("u", F.col("m").alias("v")).union(moved).distinct(), "components")
        if moved.isEmpty() and _only_stars(edges):
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _only_stars(edges: DataFrame) -> bool:
    """Whether no centre of a star hangs on another one."""
    return edges.join(edges.select(F.col("u").alias("v")).distinct(), "v", "left_semi").isEmpty()
