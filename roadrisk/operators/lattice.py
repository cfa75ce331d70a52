"""Lattice graph over the study grid: edges, risk-weighted costs, unit snapping and cheapest routes.

The lattice has a fixed, parameter-given size (rows x cols nodes), so its
node and edge tables are bounded regardless of incident volume. Cheapest
routes are found by multi-source frontier relaxation: each round joins the
improved (origin, node) states with the edges and keeps the cheaper cost
and its predecessor, until no state improves.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.config import Lattice
from roadrisk.functions.geo import clamped_col, clamped_row
from roadrisk.operators.iterate import Rounds

DIAGONAL_WEIGHT = 1.414


def lattice_edges(spark: SparkSession, lattice: Lattice = Lattice()) -> DataFrame:
    """8-connected lattice edges in both directions; weight 1.0 straight and 1.414 diagonal."""
    nodes = spark.range(lattice.rows * lattice.cols).select(F.col("id").cast("int").alias("src"))
    offs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                     for a in (-1, 0, 1) for b in (-1, 0, 1) if (a, b) != (0, 0)])
    r = F.floor(F.col("src") / lattice.cols).cast("int")
    c = (F.col("src") % lattice.cols).cast("int")
    e = nodes.select("src", r.alias("r"), c.alias("c"), F.explode(offs).alias("o"))
    nr, nc = F.col("r") + F.col("o.a"), F.col("c") + F.col("o.b")
    inside = nr.between(0, lattice.rows - 1) & nc.between(0, lattice.cols - 1)
    diagonal = (F.col("o.a") != 0) & (F.col("o.b") != 0)
    return e.where(inside).select("src", (nr * lattice.cols + nc).cast("int").alias("dst"),
                                  F.when(diagonal, F.lit(DIAGONAL_WEIGHT)).otherwise(F.lit(1.0)).alias("weight"))


def risk_weighted_edges(edges: DataFrame, cell_risk: DataFrame, factor: float = 2.0) -> DataFrame:
    """risk_weight = weight + factor * (risk(src) + risk(dst)); cells without incidents have risk 0.

    The risk table has at most one row per lattice cell, so it is broadcast.
    """
    risk = F.broadcast(cell_risk.select(F.col("cell_id").alias("node"), F.col("severity_risk").alias("risk")))
    out = (edges.join(risk.withColumnRenamed("node", "src").withColumnRenamed("risk", "rs"), "src", "left")
           .join(risk.withColumnRenamed("node", "dst").withColumnRenamed("risk", "rd"), "dst", "left"))
    return out.select("src", "dst", "weight", (F.col("weight") + F.lit(factor) * (
        F.coalesce("rs", F.lit(0.0)) + F.coalesce("rd", F.lit(0.0)))).alias("risk_weight"))


def snap_to_lattice(points: DataFrame, lattice: Lattice = Lattice()) -> DataFrame:
    """Lattice row, column and node of each point, clamped into the lattice; null coordinates give null."""
    r = clamped_row(F.col("latitude"), lattice)
    c = clamped_col(F.col("longitude"), lattice)
    return points.withColumns({"grid_row": r, "grid_col": c, "node": (r * lattice.cols + c).cast("int")})


def cheapest_routes(origins: DataFrame, edges: DataFrame, cost_col: str = "risk_weight", max_rounds: int = 100000
                    ) -> DataFrame:
    """Least cost and predecessor from every origin node to every reachable node.

    ``origins`` has one column ``origin``; returns ``origin, node, cost, pred``.
    """
    rounds = Rounds(origins.sparkSession, every=5)
    adj = edges.select("src", "dst", F.col(cost_col).alias("len")).persist(StorageLevel.MEMORY_AND_DISK)
    state = rounds.keep(origins.distinct().select("origin", F.col("origin").alias("node"), F.lit(0.0).alias("cost"),
                                                  F.lit(None).cast("int").alias("pred")))
    frontier = state
    try:
        for _ in range(max_rounds):
            cand = (frontier.join(adj, frontier.node == adj.src)
                    .groupBy("origin", F.col("dst").alias("node"))
                    .agg(F.min(F.struct((F.col("cost") + F.col("len")).alias("c"), F.col("src").alias("p")))
                         .alias("b")))
            improved = (cand.join(state, ["origin", "node"], "left")
                        .where(F.col("cost").isNull() | (F.col("b.c") < F.col("cost")))
                        .select("origin", "node", F.col("b.c").alias("cost"), F.col("b.p").alias("pred")))
            improved = rounds.keep(improved)
            if improved.limit(1).count() == 0:
                return state.checkpoint(eager=True)
            state = (state.join(improved.select("origin", "node", F.col("cost").alias("nc"), F.col("pred").alias("np")),
                                ["origin", "node"], "full_outer")
                     .select("origin", "node", F.coalesce("nc", "cost").alias("cost"),
                             F.when(F.col("nc").isNotNull(), F.col("np")).otherwise(F.col("pred")).alias("pred")))
            state = state.checkpoint(eager=True)
            frontier = improved
        raise RuntimeError("route costs did not settle")
    finally:
        rounds.release()
        adj.unpersist()


def trace_paths(routes: DataFrame, pairs: DataFrame, max_hops: int = 100000) -> DataFrame:
    """Node lists of the cheapest routes for ``pairs(origin, target)``, origin first.

    Walks predecessors back from each target, one join per hop. Unreachable
    targets get an infinite cost and an empty path.
    """
    pred = routes.select("origin", F.col("node").alias("cur"), F.col("pred").alias("_p"))
    walk = (pairs.join(routes.select("origin", F.col("node").alias("target"), "cost"), ["origin", "target"], "left")
            .select("origin", "target", F.coalesce("cost", F.lit(math.inf)).alias("cost"),
                    F.when(F.col("cost").isNotNull(), F.col("target")).alias("cur"),
                    F.when(F.col("cost").isNotNull(), F.array(F.col("target").cast("int")))
                    .otherwise(F.array().cast("array<int>")).alias("path")))
    walk = walk.checkpoint(eager=True)
    for _ in range(max_hops):
        active = F.col("cur").isNotNull() & (F.col("cur") != F.col("origin"))
        if walk.where(active).limit(1).count() == 0:
            return walk.select("origin", "target", "cost", "path")
        step = walk.join(pred, ["origin", "cur"], "left")
        walk = step.select(
            "origin", "target", "cost",
            F.when(active, F.col("_p")).otherwise(F.col("cur")).alias("cur"),
            F.when(active, F.concat(F.array(F.col("_p").cast("int")), F.col("path"))).otherwise(F.col("path"))
            .alias("path"))
        walk = walk.checkpoint(eager=True)
    raise RuntimeError("path walk did not reach its origin")
