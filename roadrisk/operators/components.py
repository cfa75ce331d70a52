"""Connected components of a link table, for ids of any sortable type.

Links run from a larger id to a smaller one. A round first hangs the larger neighbours of every vertex below its
smallest neighbour, then the smaller ones, until nothing moves. Each half is a grouped minimum and an equi-join,
so a vertex with very many links fills no task, and a chain shrinks by a constant factor a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.iterate import IterationLimitError, Rounds


def _below_least(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each vertex's larger (or smaller) neighbours below its least neighbour."""
    sides = links
    if larger:
        sides = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = sides.groupBy(F.col("high").alias("v")).agg(F.min("low").alias("m")).select("v", F.least("v", "m").alias("m"))
    joined = sides.join(least, sides.high == least.v)
    moved = joined.where(F.col("low") > F.col("v") if larger else F.col("low") != F.col("m")).select(
        F.col("low").alias("high"), F.col("m").alias("low"))
    if not larger:
        moved = moved.unionByName(least.select(F.col("v").alias("high"), F.col("m").alias("low")))
    return moved.where("high != low").distinct()


def connected_components(links: DataFrame, a: str, b: str, max_rounds: int = 60) -> DataFrame:
    """``(id, component)`` of every linked id; ``component`` is the smallest id that links lead to.

    Direction, repeats and links of an id to itself do not matter.
    """
    # every round is written: its plan reads the links several times, so a plan over several rounds would multiply
    rounds = Rounds(links.sparkSession, every=1)
    edges = rounds.keep(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct())
    before = None
    for _ in range(max_rounds):
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(roots)
        before = now
        edges = rounds.keep(_below_least(_below_least(edges, larger=True), larger=False))
    raise IterationLimitError(f"components did not settle in {max_rounds} rounds")
