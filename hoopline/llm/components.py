"""Connected components of a graph given as edges, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopline.sources.storage import checkpointed, in_fewer_tasks


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has the long columns ``a`` and ``b``, in any order and with
    repeats. Returns ``node`` and ``component`` for every node of an edge
    between two different nodes. Each round hangs every node's larger
    neighbours, then its smaller ones, onto its smallest neighbour, until all
    components are stars around their smallest node. Rounds grow with the
    logarithm of the longest path. Edges are dealt by their larger end, so a
    node that many hang on does not gather them in one task.
    """
    edges = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    neighbours = Window.partitionBy("a")
    moved = True
    while moved:
        edges = in_fewer_tasks(edges)
        # A node that is never the larger end of an edge is its own smallest.
        least = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        larger = edges.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b"), F.col("least").isNotNull().alias("moved"))
        smaller = larger.repartition("a").groupBy("a", "b").agg(F.max("moved").alias("moved")).withColumn("least", F.min("b").over(neighbours))
        # The edge to the smallest neighbour stays; the others' far ends move there.
        edges = checkpointed(smaller.select(F.expr("if(b = least, a, b)").alias("a"), F.col("least").alias("b"), F.expr("moved or b > least").alias("moved")))
        moved = in_fewer_tasks(edges).agg(F.max("moved")).first()[0]
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
