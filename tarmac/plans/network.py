"""The airport network flown by booked segments: components, importance and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.graph import bfs_hops, connected_components, pagerank
from tarmac.plans.models import STG_TRANSACTIONS_SQL, stg_transactions
from tarmac.sources.tables import read_bookings, stored


def segment_graph(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (non-empty codes) and weighted directed edges (rows per departure-arrival pair).

    Both come from the stored counts per pair, so the rounds of a graph job
    never go back to the bookings.
    """
    pair = F.col("DepartureAirportCode").alias("src"), F.col("ArrivalAirportCode").alias("dst")
    pairs = stored(staging.groupBy(*pair).agg(F.count(F.lit(1)).cast("double").alias("weight")), "airport_pairs")
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("node")).where(F.col("node") != "").distinct()
    return nodes, pairs.where((F.col("src") != "") & (F.col("dst") != ""))


def _graph(spark: SparkSession, root: str):
    return segment_graph(stg_transactions(read_bookings(spark, root)))


def run_airport_components(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("code"), "component", "size"
    )


def run_airport_rank(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return pagerank(nodes, edges).select(F.col("node").alias("code"), "rank")


def busiest_origin(bookings: DataFrame) -> str | None:
    """The non-null origin code on the most booking rows, ties to the smallest code."""
    top = (
        bookings.where(F.col("OriginAirportCode").isNotNull())
        .groupBy("OriginAirportCode")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("OriginAirportCode"))
        .first()
    )
    return top.OriginAirportCode if top else None


def run_hops_from_hub(spark: SparkSession, root: str) -> DataFrame:
    bookings = read_bookings(spark, root)
    hub = busiest_origin(bookings)
    nodes, edges = segment_graph(stg_transactions(bookings))
    if hub is None:
        return spark.createDataFrame([], "code string, hops int")
    hops = bfs_hops(edges, hub)
    # The hub counts only when it is a node of the flown network.
    reachable = hops.join(nodes, "node", "left_semi")
    return reachable.select(F.col("node").alias("code"), F.col("hops").cast("int"))


# Breadth-first reach from the busiest origin, as a bounded recursive query.
HOPS_FROM_HUB_SQL = f"""
WITH RECURSIVE s AS ({STG_TRANSACTIONS_SQL}),
e AS (SELECT DISTINCT DepartureAirportCode AS src, ArrivalAirportCode AS dst FROM s
      WHERE DepartureAirportCode <> '' AND ArrivalAirportCode <> ''),
nodes AS (SELECT DepartureAirportCode AS node FROM s WHERE DepartureAirportCode <> ''
          UNION SELECT ArrivalAirportCode FROM s WHERE ArrivalAirportCode <> ''),
hub AS (SELECT OriginAirportCode AS node FROM bookings WHERE OriginAirportCode IS NOT NULL
        GROUP BY OriginAirportCode ORDER BY count(*) DESC, OriginAirportCode LIMIT 1),
bfs(node, hops) AS (
  SELECT node, 0 FROM hub
  UNION SELECT e.dst, bfs.hops + 1 FROM bfs JOIN e ON e.src = bfs.node
  WHERE bfs.hops < (SELECT count(*) FROM nodes)
)
SELECT node AS code, min(hops)::INTEGER AS hops FROM bfs WHERE node IN (SELECT node FROM nodes) GROUP BY node
"""
