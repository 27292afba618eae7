"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.folders import written


def _toward_smaller(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node itself, to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    others = edges.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return others.union(least).where("node != to").distinct()


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node that it knows."""
    both = edges.union(edges.select("to", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
    return both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of an edge list ``a, b`` that has another neighbour than itself, the smallest node it reaches.

    Returns ``node, component``; the smallest node of each component is left out. Edges may repeat and point either way. No
    step gathers a component in one place, and each writes its edges to shared storage.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node != to").distinct(), "edges")
    state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    while state[0]:
        edges = written(_toward_smaller(_toward_smallest(edges)), "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select("node", F.col("to").alias("component"))
