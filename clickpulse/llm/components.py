"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.tables import settled


def _to_minimum(edges: DataFrame, smaller_side: bool) -> DataFrame:
    """One star step: link each node's larger (or smaller) neighbours to its minimum.

    The minimum is a partial aggregate and comes back by a join, so a node with very many
    neighbours is never gathered in one task.
    """
    if smaller_side:  # edges (u, v) with u > v: every node and its smaller neighbours
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        kept = edges.join(lowest, "u").where("v != m").select(F.col("v").alias("u"),
                                                              F.col("m").alias("v"))
        return kept.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.join(lowest, "u").where("v > u and v != m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.where("u != m").select("u", F.col("m").alias("v"))).distinct())


def components(edges: DataFrame) -> DataFrame:
    """Columns (id, component_id) of every node of ``edges`` (a, b).

    ``component_id`` is the smallest node that can be reached. Edges from a node to itself,
    repeated edges and edges with a null end are ignored. Large-star and small-star steps
    alternate until every node hangs directly on its component's minimum; the number of
    rounds grows with the logarithm of the longest path.
    """
    current = settled(edges.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        stars = current.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
                            .alias("h")).first()
        if stars == before or not stars["n"]:
            break
        before = stars
        current = settled(_to_minimum(_to_minimum(current, False), True))
    return (current.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
            .unionByName(current.select(F.col("v").alias("id"), F.col("v").alias("component_id"))
                         .distinct()))
