"""Connected components of a graph given as an edge table, by alternating star contraction.

Every pass links each node to the smallest node in reach. The passes aggregate per node before they join, so a node
with very many edges is not gathered in one task, and the number of passes grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``edges`` has two long columns ``a`` and ``b``; returns ``node`` and ``component``, the smallest node reachable.

    Only nodes that are not themselves the smallest of their component are listed. Self loops and repeated or reversed
    edges are allowed; rows with a null end are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    current = (edges.filter("a != b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = _small_star(_large_star(current)).checkpoint()
