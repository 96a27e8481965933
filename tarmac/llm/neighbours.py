"""Nearest neighbours through shifted space-filling curves.

Vectors are projected to a few dimensions under several random rotations and
shifts, and each projection is ordered along a Hilbert curve by a range
partitioning in Spark. Around every query the nearest entries of each ordering
are merged and ranked; their k-th distance bounds how far the true neighbours
can be. Vectors are also stored in blocks of curve neighbours with a centre and
a radius. The stated queries then meet all blocks: blocks beyond the bound are
skipped, the others are searched exactly, so the answer does not depend on how
well the curves preserve nearness.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.hilbert import grid_cells, hilbert_keys
from tarmac.llm.shared import bounded_sample, map_rows, stored
from tarmac.sources.tables import read_table

CURVES = 4
CURVE_DIMENSIONS = 8
GRID_BITS = 7
WINDOW = 32  # entries on either side of a query in each ordering
BLOCK_ROWS = 2048
QUERY_ROWS = 512
SAMPLE_ROWS = 2000  # vectors that the projections are scaled on


def usable(vector: Column) -> Column:
    """Whether a vector is there, finite in every component and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Curves:
    """Random rotations and shifts, scaled on a sample of vectors."""

    def __init__(self, sample: np.ndarray, seed: int = 5):
        random = np.random.default_rng(seed)
        width = sample.shape[1]
        self.mean = sample.mean(axis=0)
        self.axes, self.shifts = [], []
        for _ in range(CURVES):
            axes = np.linalg.qr(random.standard_normal((width, min(width, CURVE_DIMENSIONS))))[0]
            spread = ((sample - self.mean) @ axes).std(axis=0)
            self.axes.append(axes / np.maximum(spread, 1e-12))
            self.shifts.append(random.uniform(-0.5, 0.5, axes.shape[1]))

    def keys(self, vectors: np.ndarray, curve: int) -> list[int]:
        points = (vectors - self.mean) @ self.axes[curve] + self.shifts[curve]
        return hilbert_keys(grid_cells(points, GRID_BITS), GRID_BITS).tolist()


def window_bounds(ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, neighbour, distance) of the k nearest entries in the window around each query."""
    for at in np.flatnonzero(asked):
        near = np.arange(max(0, at - WINDOW), min(len(ids), at + WINDOW + 1))
        near = near[ids[near] != ids[at]]
        distance = np.sqrt(((vectors[near] - vectors[at]) ** 2).sum(axis=1))
        for i in np.argsort(distance, kind="stable")[:k]:
            yield int(ids[at]), int(ids[near[i]]), float(distance[i])


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, int, float]]:
    """The k nearest vectors of a block for each query, no farther than the query's bound."""
    centre = vectors.mean(axis=0)
    radius = np.sqrt(((vectors - centre) ** 2).sum(axis=1)).max()
    open_ = np.sqrt(((queries - centre) ** 2).sum(axis=1)) - radius <= bounds * (1 + 1e-9) + 1e-9
    squares = (vectors**2).sum(axis=1)
    for part in batched(np.flatnonzero(open_).tolist(), 16):
        part = np.array(part)
        rough = (queries[part] ** 2).sum(axis=1)[:, None] + squares - 2 * queries[part] @ vectors.T
        slack = 1e-9 * (1 + squares.max())
        near = (rough <= bounds[part, None] ** 2 * (1 + 1e-9) + slack) & (query_ids[part, None] != ids)
        row, column = np.nonzero(near)
        distance = np.sqrt(((queries[part[row]] - vectors[column]) ** 2).sum(axis=1))
        order = np.lexsort((ids[column], distance, row))
        first = np.searchsorted(row[order], row[order])  # where the query's results begin
        for i in order[np.arange(len(order)) - first < k]:
            yield int(query_ids[part[row[i]]]), int(ids[column[i]]), float(distance[i])


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors of each row for which ``asked`` holds.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller vec_id. Vectors that are null, zero or not finite, and those whose
    length is not the table's most common one, take no part. Repeats of a row
    count once; rows without a vec_id are left out.
    """
    clean = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    clean = clean.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    lengths = clean.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = stored(clean.where(F.size("embedding") == lengths.n).distinct())
    curves = Curves(np.array([r.embedding for r in bounded_sample(rows, "vec_id", SAMPLE_ROWS).collect()]))

    def place(source: Iterator[tuple]) -> Iterator[tuple]:
        for some in batched(source, 1000):
            matrix = np.array([v for _, v, _ in some])
            for curve in range(CURVES):
                for (vec_id, _, is_asked), key, vector in zip(some, curves.keys(matrix, curve), matrix, strict=True):
                    yield curve, key, vec_id, is_asked, vector.tobytes()

    placed = map_rows(
        rows.select("vec_id", "embedding", F.coalesce(asked, F.lit(False)).alias("asked")),
        "curve int, curve_key long, vec_id long, asked boolean, vector binary",
        place,
    )
    ordered = stored(placed).repartitionByRange("curve", "curve_key", "vec_id")
    ordered = ordered.sortWithinPartitions("curve", "curve_key", "vec_id")

    def windows(source: Iterator[tuple]) -> Iterator[tuple]:
        for some in batched(source, BLOCK_ROWS):
            curve, _, ids, is_asked, data = zip(*some, strict=True)
            curve, ids, is_asked = np.array(curve), np.array(ids), np.array(is_asked)
            matrix = np.frombuffer(b"".join(data)).reshape(len(ids), -1)
            for c in np.unique(curve):
                own = curve == c
                yield from window_bounds(ids[own], matrix[own], is_asked[own], k)

    met = map_rows(ordered, "query_id long, vec_id long, distance double", windows).distinct()
    by_distance = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    bounds = met.withColumn("place", F.row_number().over(by_distance)).where(F.col("place") == k)

    def blocks(source: Iterator[tuple]) -> Iterator[tuple]:
        for some in batched(source, BLOCK_ROWS):
            yield np.array([i for i, _ in some]).tobytes(), b"".join(v for _, v in some)

    first_curve = ordered.where(F.col("curve") == 0).select("vec_id", "vector")
    stored_blocks = stored(map_rows(first_curve, "ids binary, vectors binary", blocks, 8))

    def chunks(source: Iterator[tuple]) -> Iterator[tuple]:
        for some in batched(source, QUERY_ROWS):
            ids, data, limits = zip(*some, strict=True)
            yield np.array(ids).tobytes(), b"".join(data), np.array(limits).tobytes()

    first_asked = ordered.where((F.col("curve") == 0) & F.col("asked")).select("vec_id", "vector")
    limited = first_asked.join(bounds.select(F.col("query_id").alias("vec_id"), "distance"), "vec_id", "left")
    queries = map_rows(
        limited.select("vec_id", "vector", F.coalesce("distance", F.lit(float("inf")))),
        "query_ids binary, queries binary, bounds binary",
        chunks,
        8,
    )
    # Every chunk of queries goes to every group of blocks, and each block lies in one group.
    groups = max(1, stored_blocks.count() // 2)
    sent = queries.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    grouped = stored_blocks.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))

    def search(source: Iterator[tuple]) -> Iterator[tuple]:
        for query_ids, data, limits, ids, block in source:
            own = np.frombuffer(query_ids, np.int64), np.frombuffer(data).reshape(len(query_ids) // 8, -1)
            other = np.frombuffer(ids, np.int64), np.frombuffer(block).reshape(len(ids) // 8, -1)
            yield from search_block(*own, np.frombuffer(limits), *other, k)

    pairs = sent.join(grouped, "group").select("query_ids", "queries", "bounds", "ids", "vectors")
    found = map_rows(pairs, "query_id long, vec_id long, score double", search)
    by_score = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
