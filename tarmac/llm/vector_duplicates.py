"""Near-duplicate vectors through products of int8 tiles.

Vectors are scaled to length one and rounded to int8, each with its own scale
and with the exact length of its rounding error. Products of whole tiles of
rounded vectors then bound every cosine from both sides. Only pairs whose bounds
leave the threshold in between are computed again in full precision, so the
links are exactly those of a full comparison.

Vectors are laid along a space-filling curve and cut into blocks. A block's
centre and radius rule out other blocks before any vector is sent to them. Dense
groups never become lists of pairs: a tile reports, per vector, how many links
it has and one vector that stands for its group within the tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.hilbert import grid_cells, hilbert_keys
from tarmac.llm.neighbours import usable
from tarmac.llm.shared import map_rows, ranked, sized, stored
from tarmac.operators.graph import connected_components
from tarmac.sources.tables import read_table

THRESHOLD = 0.95
BLOCK_ROWS = 8192
STRIP_ROWS = 256  # rows of one block that meet a whole other block at once
CURVE_DIMENSIONS = 6
GRID_BITS = 8
MOST_PARTITIONS = 100_000
EXACT_FLOAT32 = (1 << 24) // 127**2  # longest int8 vectors whose product float32 holds without rounding


class Tile:
    """Unit vectors of one block, rounded to int8."""

    def __init__(self, rows: bytes, vectors: bytes, width: int, precision: str):
        self.rows = np.frombuffer(rows, np.int64)
        raw = np.frombuffer(vectors, precision).reshape(-1, width).astype(float)
        raw /= np.abs(raw).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        self.units = raw / np.sqrt((raw**2).sum(axis=1, keepdims=True))
        self.step = np.abs(self.units).max(axis=1) / 127
        self.codes = np.rint(self.units / self.step[:, None]).astype(np.int8)
        # Length of what rounding took away, with room for the double arithmetic itself.
        self.error = np.sqrt(((self.units - self.codes * self.step[:, None]) ** 2).sum(axis=1)) + 1e-12


def linked_pairs(a: Tile, b: Tile, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of all pairs with a cosine of at least ``threshold``, strip by strip.

    With x = x' + e and y = y' + f, where x' and y' are the rounded vectors,
    x.y differs from x'.y' by e.y + x'.f, which is at most |e| + (1 + |e|) |f|.
    """
    kind = np.float32 if a.codes.shape[1] <= EXACT_FLOAT32 else np.float64
    columns = b.codes.astype(kind).T
    # Lowest integer product, times the row's step, that could reach the threshold in each column.
    widest = a.error.max()
    least = ((threshold - widest - (1 + widest) * b.error) / b.step * (1 - 1e-6) - 1e-3).astype(kind)
    for start in range(0, len(a.rows), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        product = a.codes[strip].astype(kind) @ columns
        i, j = np.nonzero(product * a.step[strip, None].astype(kind) >= least)
        if not len(i):
            continue
        rough = product[i, j] * a.step[i + start] * b.step[j]
        slack = a.error[i + start] + (1 + a.error[i + start]) * b.error[j]
        linked = rough - slack >= threshold
        for open_ in batched(np.flatnonzero(~linked & (rough + slack >= threshold)).tolist(), 1 << 16):
            at = np.array(open_)
            linked[at] = (a.units[i[at] + start] * b.units[j[at]]).sum(axis=1) >= threshold
        yield i[linked] + start, j[linked]


def tile_links(a: Tile, b: Tile, threshold: float) -> Iterator[tuple[int, int, int]]:
    """(row, links, root) for every vector that has a link between the two tiles.

    ``root`` is the smallest row that links within these tiles lead to. A tile
    may meet itself; a vector is never linked to itself.
    """
    same = a is b
    at_b = 0 if same else len(a.rows)
    rows = a.rows if same else np.concatenate([a.rows, b.rows])
    links = np.zeros(len(rows), np.int64)
    root = np.arange(len(rows))
    for i, j in linked_pairs(a, b, threshold):
        if same:
            i, j = i[i != j], j[i != j]
        j = j + at_b
        links += np.bincount(i, minlength=len(rows))
        if not same:  # within one tile each pair turns up from both ends
            links += np.bincount(j, minlength=len(rows))
        join_roots(root, i, j)
    smallest = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(smallest, root, rows)
    for at in np.flatnonzero(links):
        yield int(rows[at]), int(links[at]), int(smallest[root[at]])


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of linked positions; afterwards every position points straight to its group's root."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(deeper := root[root], root):
            root[:] = deeper


def curve_blocks(rows: DataFrame, precision: str, block_rows: int) -> DataFrame:
    """Blocks of vectors that follow each other along a curve, each with its length, centre and radius in radians."""

    def place(source: Iterator[tuple]) -> Iterator[tuple]:
        axes: dict[int, np.ndarray] = {}
        for some in batched(source, 1000):
            for width, same in groupby(sorted(some, key=lambda r: len(r[1])), key=lambda r: len(r[1])):
                ids, vectors = zip(*same, strict=True)
                matrix = np.array(vectors, dtype=precision)
                if width not in axes:
                    random = np.random.default_rng(width)
                    axes[width] = random.standard_normal((width, min(width, CURVE_DIMENSIONS)))
                points = matrix.astype(float) / np.abs(matrix).max(axis=1, keepdims=True)
                points /= np.sqrt((points**2).sum(axis=1, keepdims=True))
                keys = hilbert_keys(grid_cells(points @ axes[width], GRID_BITS), GRID_BITS).tolist()
                yield from ((width, key, row, v.tobytes()) for key, row, v in zip(keys, ids, matrix, strict=True))

    placed = stored(map_rows(rows, "width int, key long, row long, vector binary", place))
    # Blocks follow from the rows' places alone, so that there are as few for any number of partitions.
    in_order = ranked(placed, "width", "key", "row")
    number = F.floor((F.col("rank") - 1) / F.lit(block_rows)).alias("block")
    numbered = in_order.select(number, "width", "row", "vector").repartition("block").sortWithinPartitions("block", "width")

    def cut(source: Iterator[tuple]) -> Iterator[tuple]:
        for (_, width), same in groupby(source, key=lambda r: r[:2]):
            _, _, ids, vectors = zip(*same, strict=True)
            ids, vectors = np.array(ids).tobytes(), b"".join(vectors)
            units = Tile(ids, vectors, width, precision).units
            centre = units.mean(axis=0)
            centre /= max(np.sqrt((centre**2).sum()), 1e-300)
            radius = np.arccos(np.clip((units @ centre).min(), -1, 1))
            yield width, ids, vectors, centre.tolist(), float(radius)

    schema = "width int, rows binary, vectors binary, centre array<double>, radius double"
    return stored(map_rows(numbered, schema, cut, 4)).withColumn("block", F.monotonically_increasing_id())


def block_pairs(blocks: DataFrame, threshold: float) -> DataFrame:
    """(a, b) of all blocks that may hold a linked pair, judged by their centres and radii alone."""
    bounds = blocks.select("block", "width", "centre", "radius")
    a = bounds.select(*(F.col(c).alias(f"{c}_a") for c in bounds.columns))
    b = bounds.select(*(F.col(c).alias(f"{c}_b") for c in bounds.columns))
    cosine = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))
    reach = F.col("radius_a") + F.col("radius_b") + float(np.arccos(threshold)) + 1e-6
    near = (F.col("width_a") == F.col("width_b")) & (F.col("block_a") <= F.col("block_b"))
    return a.join(b, near).where((F.col("block_a") == F.col("block_b")) | (angle <= reach)).select("block_a", "block_b")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows whose cosine with this one is at least
    ``threshold``, which must lie above 0. ``component_id`` is the smallest
    vec_id that links lead to, and ``kept`` marks the one row that stays of
    each component. Vectors that are null, empty, zero or not finite link with
    nothing, and neither do vectors of different length. Rows that repeat a
    vec_id count as vectors of their own; a null vec_id names a component only
    if it has no other.
    """
    precision = "f4" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "f8"
    own = vectors.select(F.col("vec_id").cast("long"), F.col("embedding"))
    own = stored(own).withColumn("row", F.monotonically_increasing_id())
    sound = own.where(usable(F.col("embedding").cast("array<double>"))).select("row", "embedding")
    blocks = curve_blocks(sound, precision, block_rows)
    pairs = sized(block_pairs(blocks, threshold))
    # Each block goes once to every pair it belongs to, and every pair of blocks has a partition of its own where possible.
    ends = F.explode(F.array_distinct(F.array("block_a", "block_b"))).alias("block")
    sent = blocks.join(pairs.select("block_a", "block_b", ends), "block")
    tiles = (
        sent.repartition(max(1, min(2 * pairs.count(), MOST_PARTITIONS)), "block_a", "block_b")
        .sortWithinPartitions("block_a", "block_b", "block")
        .select("block_a", "block_b", "width", "rows", "vectors")
    )

    def meet(source: Iterator[tuple]) -> Iterator[tuple]:
        for _, pair in groupby(source, key=lambda r: r[:2]):
            tiles = [Tile(rows, data, width, precision) for _, _, width, rows, data in pair]
            yield from tile_links(tiles[0], tiles[-1], threshold)

    met = stored(map_rows(tiles, "row long, links long, root long", meet, 10_000))
    counts = met.groupBy("row").agg(F.sum("links").alias("n_links"))
    joined = connected_components(
        counts.select(F.col("row").alias("node")), met.select(F.col("row").alias("src"), F.col("root").alias("dst"))
    )
    linked = joined.join(counts.withColumnRenamed("row", "node"), "node")
    placed = own.join(linked, own["row"] == linked["node"], "left").select(
        "vec_id", "row", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component"
    )
    first = F.min(F.struct(F.col("vec_id").isNull(), "vec_id", "row")).alias("first")
    firsts = placed.where(F.col("component").isNotNull()).groupBy("component").agg(first)
    alone = F.col("component").isNull()
    return placed.join(firsts, "component", "left").select(
        "vec_id",
        "n_links",
        F.when(alone, F.col("vec_id")).otherwise(F.col("first.vec_id")).alias("component_id"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
    )


def run_near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
