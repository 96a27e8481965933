"""Iterative graph algorithms over edge DataFrames.

Each algorithm is a loop of joins and aggregates over (src, dst) edge
frames. Intermediate state is checkpointed to the shared checkpoint folder
every few rounds, which cuts the growing lineage and lets a job survive lost
executors without recomputing from the start.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.tables import ensure_checkpoint_dir

CHECKPOINT_EVERY = 5


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of its undirected component.

    Every node points to its smallest neighbour, pointers are followed to their
    roots, and the edges are redrawn between roots. Edges inside a merged part
    vanish, so dense groups shrink to a few edges after the first round; it
    ends when no edge is left.
    """
    a, b = F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    links = _cut(edges.where(F.col("src") != F.col("dst")).select(a, b).distinct())
    labels = nodes.select("node", F.col("node").alias("component")).distinct()
    while not links.isEmpty():
        roots = _roots(links)
        labels = _cut(
            labels.join(roots.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("root", "component").alias("component")
            )
        )
        lower = links.join(roots.select(F.col("node").alias("a"), F.col("root").alias("src")), "a")
        redrawn = lower.join(roots.select(F.col("node").alias("b"), F.col("root").alias("dst")), "b")
        links = _cut(redrawn.where(F.col("src") != F.col("dst")).select(a, b).distinct())
    return labels


def _roots(links: DataFrame) -> DataFrame:
    """(node, root) after following each node's smallest neighbour until it points to itself."""
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    pointers = _cut(ends.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")))
    while True:
        onward = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = _cut(
            pointers.join(onward, "root").select("node", F.col("next").alias("root"), F.col("root").alias("before"))
        )
        pointers = moved.select("node", "root")
        if moved.where(F.col("root") != F.col("before")).isEmpty():
            return pointers


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Stationary PageRank (node, rank) over weighted directed edges (src, dst, weight).

    Teleport is uniform over all nodes; a node without out-edges spreads its
    rank evenly over all nodes. Ranks sum to 1. Rounds are planned in batches
    and checkpointed; iteration stops once the largest change of any rank in
    a round falls below ``tolerance``.
    """
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    transitions = _cut(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
    )
    has_out = _cut(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")))
    ranks = _cut(nodes.select("node", F.lit(1.0 / n).alias("rank")))

    def step(current: DataFrame) -> DataFrame:
        dangling = (
            current.join(has_out, "node", "left")
            .where(F.col("has_out").isNull())
            .agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("d"))
        )
        flow = (
            transitions.join(current.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        base = (1.0 - damping) / n
        return (
            current.select("node")
            .join(flow, "node", "left")
            .join(F.broadcast(dangling), how="left")
            .select(
                "node",
                (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.col("d") / F.lit(n))).alias(
                    "rank"
                ),
            )
        )

    while True:
        for _ in range(CHECKPOINT_EVERY):
            ranks = step(ranks)
        ranks = _cut(ranks)
        before_last = step(ranks)
        delta = before_last.join(ranks.withColumnRenamed("rank", "r0"), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("r0"))).alias("m")
        ).first().m
        ranks = _cut(before_last)
        if delta is None or delta < tolerance:
            return ranks


def bfs_hops(edges: DataFrame, source: str) -> DataFrame:
    """(node, hops): fewest directed edges from ``source`` to every reachable node."""
    adjacency = _cut(edges.select("src", "dst").distinct().where(F.col("src") != F.col("dst")))
    spark = edges.sparkSession
    visited = _cut(spark.createDataFrame([(source, 0)], "node string, hops int"))
    frontier = visited
    for hops in count(1):
        reached = (
            adjacency.join(frontier.select(F.col("node").alias("src")), "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
            .select("node", F.lit(hops).alias("hops"))
        )
        reached = _cut(reached)
        if reached.isEmpty():
            return visited
        visited = _cut(visited.unionByName(reached))
        frontier = reached
