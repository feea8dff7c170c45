"""Connected components of a large graph by alternating star contractions.

Each round links every node's larger neighbours to its smallest one, then
its smaller neighbours likewise, until every component is a star around its
smallest node. The work of a round is two aggregations and two joins over
the edges; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.ranking import materialize


def _contract(edges: DataFrame) -> DataFrame:
    """One round on ``edges(a, b)`` with ``a > b``; the same form comes back."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Direction and repetition of edges do not matter; an edge from a node to
    itself or with a null end is no edge. No edges give no rows. Every round
    is checkpointed in the shared folder, so a lost executor costs one round.
    """
    now = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if found[0] == 0 or tuple(found) == mark:
            break
        mark = tuple(found)
        now = materialize(_contract(now))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
