"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import written


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``m``, the smallest node among a and all its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
    return row["n"], row["s"] or 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and ``root``, the smallest node that it reaches, for every node of the edges (a, b).

    Edges are turned into stars around the smallest node in turns: first every
    larger neighbour is tied to a node's smallest one, then every smaller
    neighbour. Each turn is written, and the work ends when nothing changes,
    after a number of turns that grows with the logarithm of the graph.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        larger = _smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = _smallest_neighbour(larger)
        edges = written(smaller.select("b", "m").where("b <> m").union(smaller.select("a", "m")).toDF("a", "b").distinct(),
                        "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
