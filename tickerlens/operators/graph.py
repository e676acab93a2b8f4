"""Iterative graph algorithms over edge DataFrames.

Both algorithms keep the graph as DataFrames and run one join plus one aggregate
per round, so rounds are distributed like any other job.  After one or a few rounds the
current state is saved in the session's checkpoint folder, which cuts the lineage (plans
stay small) and lets a lost executor recompute from the last state rather than from round
zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.session import written


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id reachable from it.

    ``edges`` has ``src`` and ``dst`` columns and is read as undirected.  In each round a
    node takes the smallest label among itself and its neighbours, and then the label of the
    node that label names, so that labels travel along paths in ever longer jumps.  It ends
    when no label changes, however many rounds that takes.  Returns ``node, component``.

    The rounds' states are tables, not checkpoints: a checkpoint keeps the estimated size of its
    plan, whose digits double with every round of joins until they fill the driver's memory.
    """
    links = written(_both_ways(edges).distinct(), "graph-links")
    labels = written(links.groupBy(F.col("src").alias("node")).agg(
        F.least(F.first("src"), F.min("dst")).alias("label")), "graph-labels")
    while True:
        offers = (links.join(labels.withColumnRenamed("node", "src"), "src")
                  .select(F.col("dst").alias("node"), "label", F.lit(None).cast("boolean").alias("own")))
        nearest = (labels.withColumn("own", F.lit(True)).unionByName(offers).groupBy("node")
                   .agg(F.min("label").alias("label"), F.max(F.when(F.col("own"), F.col("label"))).alias("old")))
        jumps = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = written(nearest.join(jumps, "label", "left")
                         .select("node", F.least("label", "further").alias("label"), "old"), "graph-labels")
        if labels.where("label != old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.drop("old")


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
                      rounds_per_job: int = 8) -> DataFrame:
    """PageRank over weighted directed edges ``src, dst, weight``.

    r(v) = (1 - d) / N + d * sum over u->v of r(u) * w(u, v) / W(u), where W(u) is
    the weight leaving u and N the number of nodes on an edge.  Power iteration,
    ``rounds_per_job`` rounds per Spark job (each job ends in a checkpoint), until the
    total absolute change over those rounds is below ``tol``.  Returns ``node, rank``.
    """
    edges = edges.checkpoint()  # read four times below; computed once
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = (edges.join(out_weight, "src")
            .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
            .checkpoint())
    nodes = (norm.select(F.col("src").alias("node"))
             .unionByName(norm.select(F.col("dst").alias("node"))).distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    teleport = F.lit((1.0 - damping) / n)

    zero_inflow = nodes.select("node", F.lit(0.0).alias("inflow"))

    def step(ranks: DataFrame) -> DataFrame:
        # One aggregation per round: every node gets a zero row, so nodes without
        # in-edges keep their teleport share without a second join.
        flow = (norm.join(ranks.withColumnRenamed("node", "src"), "src")
                .select(F.col("dst").alias("node"), (F.col("rank") * F.col("share"))
                        .alias("inflow")))
        summed = flow.unionByName(zero_inflow).groupBy("node").agg(F.sum("inflow").alias("inflow"))
        return summed.select("node", (teleport + F.lit(damping) * F.col("inflow")).alias("rank"))

    # Start from the weight flowing into each node: for symmetric graphs this is the
    # undamped walk's stationary vector, so few rounds remain.  Any start converges
    # to the same fixed point.
    in_weight = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_w"))
    total = edges.agg(F.sum("weight")).first()[0] or 1.0
    ranks = (nodes.join(in_weight, "node", "left")
             .select("node", (teleport + F.lit(damping / total)
                              * F.coalesce(F.col("in_w"), F.lit(0.0))).alias("rank"))
             .checkpoint())
    while True:
        updated = ranks
        for _ in range(rounds_per_job):
            updated = step(updated)
        updated = updated.checkpoint()
        delta = (updated.join(ranks.withColumnRenamed("rank", "old"), "node")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("d")).first()["d"])
        ranks = updated
        if delta is None or delta < tol:
            return ranks
