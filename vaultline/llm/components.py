"""Connected components of a graph given as an edge table.

Every round each node moves to the neighbour (or itself) that comes first in an
order drawn anew for that round, and edges are rewritten to the nodes moved to.
Edges inside one node vanish, so the graph shrinks by a constant share a round
and no node has to see its whole component. Only the question whether any edge is left comes
back to the program.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.session import materialize


def _order(node: str, turn: int) -> Column:
    return F.xxhash64(F.col(node), F.lit(turn))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each node of ``edges`` (``a``, ``b``: long).

    Two nodes have the same root exactly when a path joins them. Nodes without
    an edge to another node are left out. An empty edge table gives no rows.
    """
    def both_ways(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a <> b")
        return pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()

    left = materialize(both_ways(edges.select("a", "b")), "edges")
    labels = None
    turn = 0
    while not left.isEmpty():
        # Hash and id are two plain numbers, so the minimum needs no sorting.
        first = left.groupBy("a").agg(F.min(_order("b", turn)).alias("first"))
        moves = materialize(
            left.join(first, "a").where(_order("b", turn) == F.col("first")).groupBy("a", "first").agg(F.min("b").alias("b"))
            .select(F.col("a").alias("node"),
                    F.when(_order("a", turn) <= F.col("first"), F.col("a")).otherwise(F.col("b")).alias("to")), "moves")
        ends = moves.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        left = materialize(both_ways(
            left.where("a < b").join(moves.withColumnRenamed("node", "a"), "a").join(ends, "b")
            .select(F.col("to").alias("a"), F.col("to_b").alias("b"))), "edges")
        if labels is None:
            labels = moves.select("node", F.col("to").alias("root"))
        else:
            steps = moves.select(F.col("node").alias("root"), "to")
            labels = materialize(labels.join(steps, "root", "left").select(
                "node", F.coalesce("to", "root").alias("root")), "labels")
        turn += 1
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
