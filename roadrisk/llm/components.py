"""Connected components of a link table by alternating star contractions.

Every round hangs the larger neighbours of a vertex below its smallest one,
then does the same for the smaller neighbours. Each step is one grouped
minimum and one join on the vertex, so no vertex's neighbour list is ever
gathered in one place, and chains shorten by a factor in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.staging import staged


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select(F.col("high").alias("centre"), F.least("high", "least").alias("least"))
    return (both.join(least, both.high == least.centre).where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "centre")
    moved = (edges.join(least, edges.high == least.centre).where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select(F.col("centre").alias("high"), F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str, b: str, max_rounds: int = 60) -> DataFrame:
    """``(id, component_id)`` for every linked vertex but the smallest of each component.

    ``links`` has two integer columns; order, repeats and self-links do not matter.
    ``component_id`` is the smallest id reachable. Raises if the rounds do not suffice.
    """
    edges = staged(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(F.col("high") != F.col("low")).distinct(), "links")
    before = None
    for _ in range(max_rounds):
        edges = staged(_hang_smaller(_hang_larger(edges)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
