"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for the nodes of ``edges`` (a, b): ``root`` is the smallest node that each reaches.

    Every round hangs each node's larger neighbours on its smallest one, then
    each node on its smallest neighbour, until every component is a star.  The
    number of rounds grows with the logarithm of the graph, whatever its shape.
    Roots themselves have no row.
    """
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()
    while True:
        edges = edges.checkpoint()
        edges = edges.coalesce(1 + edges.count() // EDGES_PER_TASK)
        if is_forest_of_stars(edges):
            return edges
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        edges = both.join(smallest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        smallest = edges.groupBy("node").agg(F.min("root").alias("low"))
        hung = edges.join(smallest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = hung.unionByName(smallest.withColumnRenamed("low", "root")).where("node <> root").distinct()


def is_forest_of_stars(edges: DataFrame) -> bool:
    """Whether every node has one root, and no root has another."""
    ends = edges.select("node", F.lit(2).alias("part")).unionByName(edges.select(F.col("root").alias("node"), F.lit(1).alias("part")).distinct())
    return ends.groupBy("node").agg(F.sum("part").alias("parts")).where("parts > 2").isEmpty()
